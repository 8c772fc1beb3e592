"""Main text of made-up web pages against the text they were made from."""

import random

from sluice.llm import page_text

WORDS = "river stone walks under quiet bridge while seven lamps & <lights> turn über 中文 slowly".split()


def escaped(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace("ü", "&uuml;")


def paragraphs(rng):
    return [" ".join(rng.choice(WORDS) for _ in range(rng.choice([1, 12, 60]))) for _ in range(rng.randint(1, 5))]


def marked_page(title, texts, rng):
    """A page that says what its elements are."""
    body = "".join(f"<p class=x{n}>\n  {escaped(text)}<br/></P>" for n, text in enumerate(texts))
    noise = escaped(" ".join(rng.sample(WORDS, 5)))
    return (f"<!doctype html><html><head><title>{noise}</title><style>p > b {{}}</style></head><body class='no-sidebar'><header>{noise}</header>"
            f"<nav><ul><li><a href='/'>{noise}</a></ul></nav><div id=cookie-notice>{noise}</div><main><article><h1>{escaped(title)}</h1>{body}"
            f"<form><input value='>'>{noise}</form><!-- <p>{noise}</p> --><script>if (1 < 2) '<p>no</p>'</script></article>"
            f"<section id='comments'><article class='comment'><p>{noise}</article></section></main><aside>{noise}</aside><footer>{noise}")


def plain_page(title, texts, rng):
    """A page whose elements have meaningless names, with a fixed text inside the article."""
    body = "".join(f"<div class=k{n}>{escaped(text)}</div>" for n, text in enumerate(texts))
    noise = "".join(f"<a href='/{n}'>{escaped(rng.choice(WORDS))}</a> " for n in range(6))
    return (f"<html><body><div class=q>{noise}</div><div class=r><div class=s><h1>{escaped(title)}</h1>{body}"
            f"<div class=t>All rights kept by nobody</div></div></div><div class=u>{rng.choice(WORDS[:5])}</div></body></html>")


def made_up_site(make, pages, seed):
    rng = random.Random(seed)
    for _ in range(pages):
        texts = [" ".join(rng.choice(WORDS) for _ in range(4)), *paragraphs(rng)]
        yield make(texts[0], texts[1:], rng), "\n".join(texts)


def texts_of(spark, rows):
    frame = spark.createDataFrame(rows, "n int, url string, html string, text string, host int").repartition(3)
    return {row.n: row.text for row in page_text.extract_text(frame, "url", "html").collect()}


def test_articles_are_found_with_and_without_telling_names(spark):
    sites = [(url, page, text) for url, make, pages, seed in (
        ("https://a.example/x?y=1", marked_page, 30, 1), ("HTTP://B.example:80/", plain_page, 30, 2), (None, marked_page, 3, 3),
        ("http://single.example", marked_page, 1, 4)) for page, text in made_up_site(make, pages, seed)]
    found = texts_of(spark, [(n, url, page, "old", 1) for n, (url, page, _) in enumerate(sites)])
    assert found == {n: text for n, (_, _, text) in enumerate(sites)}


def test_copies_of_one_page_keep_their_text(spark):
    page, text = next(made_up_site(marked_page, 1, 5))
    assert set(texts_of(spark, [(n, "http://copies.example", page, None, 0) for n in range(20)]).values()) == {text}


def test_odd_pages(spark):
    pages = [None, "", "   ", "no markup at all &amp; fine", "<p>one<p>two<b>three", "<p>a&nbsp;&#8364;\n b</p>", "<div", "<a '<a \"<p>x", "<!-- open", "a < b > c",
             "<script>never closed", "<p>" * 2000 + "deep", "<div>" * 300 + "deep" + "</div>" * 400, "word " * 100_000]
    found = texts_of(spark, [(n, f"http://host{n}.example", page, None, 0) for n, page in enumerate(pages)])
    assert [found[n] for n in range(len(pages))] == [
        "", "", "", "no markup at all & fine", "one\ntwothree", "a € b", "", "x", "", "a < b > c", "", "deep", "deep", ("word " * 100_000).strip()]
    assert texts_of(spark, []) == {}


def test_equal_occurrences_make_a_class():
    """A text that stands wherever its element does belongs to the template; one that pages merely share does not."""
    token = page_text.Token
    tokens = [token(0, 0, False, False, 5, 10, 1000, 50), token(1, 0, False, True, 5, 10, 900, 50), token(2, 1, True, False, 5, 10, 60, 0),
              token(3, 1, True, False, 4, 8, 60, 0), token(4, 0, True, False, 5, 10, 60, 0)]
    assert page_text.choose_slots(tokens) == (1, [2])
