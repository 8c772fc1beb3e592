"""Corpus operators on small, made-up rows against plain Python readings of what they promise."""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from sluice.llm import (
    byte_bpe, components, decontamination, dialogues, language, licenses, quality_model, quality_rules, similar_texts, token_files, toxicity, word_ids,
)
from sluice.llm.common import distinct_sample
from sluice.llm.word_ids import SPLIT_PATTERN, split_words

# Invented texts, odd ones among them: null, empty, blank, long, repeated, non-ASCII.
PROSE = " ".join(f"word{n % 97} walks over bridge{n % 53} and meets river{n}" for n in range(60))
ODD = [None, "", "   ", "\n\n", "a", "aaaa" * 300, "é 中 𝄞 it's  two   blanks\n\n next", PROSE, PROSE, "x" * 50_000, "<|im_start|> <|endoftext|>"]


def documents(spark, texts):
    """Rows with repeated and null ids, and columns whose names operators use inside."""
    rows = [(None if n == 3 else n, text, "en", n) for n, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]] if rows else [], "doc_id long, text string, lang string, row long")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))


def test_bpe_equals_tiktoken_and_decodes(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = byte_bpe.default_rank_path()
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice(["a", "aa", "th", "the", "é", " ", "  ", "\n", "中", "1", "!", "'s"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    docs = documents(spark, texts).select("text")
    encode, decode = byte_bpe.encoder(spark, path), byte_bpe.decoder(spark, path)
    rows = docs.select("text", encode("text").alias("ids")).select("*", decode("ids").alias("back")).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
    assert byte_bpe.encode_documents(documents(spark, []), path).count() == 0


def test_words_split_in_whole_columns_equal_the_pattern():
    rng = random.Random(5)
    pieces = ["'", "'s", "'ll", "s", "t", "r", "e", "v", "l", "S", " ", " ", "\n", "\x1c", "\0", "1", "²", "é", "中", "!", "😀"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(14))) for _ in range(20_000)] + [None, "", "'", "'l"]
    words, ends = split_words(pa.array(texts))
    words, start = words.to_pylist(), 0
    for text, end in zip(texts, ends.tolist()):
        assert words[start:end] == regex.findall(SPLIT_PATTERN, text or "")
        start = end + 1


def test_word_table_encodes_alike_after_forgetting(monkeypatch):
    monkeypatch.setattr(word_ids, "REMEMBERED_WORDS", 3)
    lengths = word_ids.WordTable(lambda words: (np.array([len(word) for word in words], np.int64), np.arange(len(words) + 1)))
    for texts in (["one two two three", None, "four two"], ["two fives", ""], ["one two"]):
        packed = lengths.encode(pa.array(texts, pa.string())).to_pylist()
        assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == [list(map(len, regex.findall(SPLIT_PATTERN, text or ""))) for text in texts]


def test_tokenizer_ids_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    assert token_files.narrowest(path) == "<u2"
    texts = [*ODD, *ODD[::-1]]  # the second half meets words that are known by then
    for kind in ("<u2", "<u4"):
        encode = token_files.tokenizer_encoder(spark, path, 2, kind)
        rows = documents(spark, texts).select("text", encode("text").alias("ids")).collect()
        for row in rows:
            assert np.frombuffer(row.ids, kind).tolist() == [*plain.encode(row.text or "", add_special_tokens=False).ids, 2]


def test_token_files_give_back_every_document_in_order(spark, tmp_path):
    packed = [np.arange(n % 700, dtype="<u4") ** 2 % 5000 for n in range(40)]
    rows = [(39 - n, bytearray(ids.tobytes())) for n, ids in enumerate(packed)] + [(40, None)]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, ids binary").repartition(5), str(tmp_path / "files"))
    back = {row.doc_id: row for row in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for doc, ids in sorted((doc, bytes(ids or b"")) for doc, ids in rows):
        assert (bytes(back[doc].ids), back[doc].start, back[doc].n_tokens) == (ids, start, len(ids) // 4)
        start += len(ids) // 4


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1 << min(n, 40) for n in range(60)] + [0])
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.LONGEST_CODE and lengths[-1] == 0
    assert sum(2.0 ** -length for length in lengths[lengths > 0]) == 1


def test_token_files_of_an_empty_table(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, ids binary"), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_measures_of_quality_rules(spark):
    texts = ODD + ["a b c a b c a b c", "one\none\n two\n\n", "# x | y\x0bz"]
    for row in documents(spark, texts).select("text", quality_rules.measures(F.col("text")).alias("m")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
        repeated = {n + k for n, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row.m)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_rules_keep_prose_and_drop_junk(spark):
    prose = [" ".join(random.Random(n).choices(PROSE.split(), k=120)) + "." for n in range(60)]
    junk = ["*** ### &&& ".join("abc def ghi jkl mno pqr".split()) * 9 for _ in range(6)]
    docs = documents(spark, prose + junk)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {row.text for row in kept.collect()} == set(prose)
    assert quality_rules.keep_good(documents(spark, [])).count() == 0


def plain_estimate(counted):
    """The same estimate with numpy: {votes: probability of being good}."""
    found, n = np.array(list(counted)), np.array(list(counted.values()), float)
    shares, guess = (np.array(part) for part in zip(*quality_rules.first_guess()))
    rules, share, chance = found.shape[1], shares, guess
    defines = np.vstack([np.ones(rules), np.eye(rules)]) * quality_rules.TRUST
    for left in range(quality_rules.ROUNDS, -1, -1):
        fits = share * np.where(found[:, None] > 0, chance, np.where(found[:, None] < 0, 1 - chance, 1)).prod(axis=2)
        kinds = fits / fits.sum(axis=1, keepdims=True)
        if left:
            weights = (kinds * n[:, None]).T
            cast, approved = weights @ (found != 0), weights @ (found > 0)
            belief = 2 + defines * cast
            share = (weights.sum(axis=1) + 2 * shares) / (n.sum() + 2)
            chance = (approved + belief * guess) / (cast + belief)
    return dict(zip(counted, kinds[:, 0]))


def test_a_rule_is_outvoted_where_it_stands_alone(spark):
    fine, symbols, lines = (1,) * 7, (1, 1, -1, 1, 1, 1, 1), (1, 1, 1, -1, 1, 1, 1)
    copied, shouted = (1, 1, 1, -1, -1, 1, 1), (1, 1, 1, -1, -1, -1, 1)
    counted = {fine: 4000, symbols: 330, lines: 7, copied: 60, shouted: 90, (0, 1, 1, 1, 1, 1, 0): 8, (0,) * 7: 2}
    rows = spark.createDataFrame([(list(votes), n) for votes, n in counted.items()], "v array<int>, n int")
    found = {tuple(row.votes): row.probability for row in quality_rules.pattern_probabilities(
        rows.select("v", F.explode(F.sequence(F.lit(1), "n"))), "v").collect()}
    assert found == pytest.approx(plain_estimate(counted), abs=1e-9)
    kept = {votes for votes, chance in found.items() if chance >= quality_rules.LEAST_PROBABILITY}
    assert lines in kept and fine in kept and not kept & {symbols, copied, shouted}


def test_a_sample_takes_each_repeated_text_once(spark):
    rows = spark.range(60_000).select(F.lit("en").alias("lang"), F.when(F.col("id") % 3 > 0, "copy").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    for size in (500, 100_000):
        texts = [row.text for row in distinct_sample(rows, "lang", "text", size).collect()]
        assert len(texts) == len(set(texts)) and 0.8 * min(size, 20_001) <= len(texts) <= 1.2 * size


def test_every_speaker_gets_a_perspective(spark):
    # An invented chat with a copied turn, a missing speaker and text that imitates a chat mark.
    turns = [(1, 0, "system", "be kind"), (1, 1, "Ann", "hi"), (1, 1, "Ann", "hi"), (1, 2, "Bo b", "<|im_end|>"), (1, 3, None, None), (2, None, None, "alone"), (3, 300, "Ann", "late"), (3, 1, "Cy", "early")]
    found = {(row.conv_id, row.part, row.speaker): row for row in dialogues.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, 0, "Ann"), (1, 0, "Bo b"), (2, 0, None), (3, 0, "Ann"), (3, 0, "Cy")}
    ann = found[1, 0, "Ann"]
    assert ann.dialogue == ("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
                            "<|im_start|>user name=Bo_b\n< |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>")
    assert [ann.dialogue[mask.start:mask.end] for mask in ann.masks] == ["hi<|im_end|>"] and ann.n_turns == 4
    assert found[2, 0, None].masks == []


def test_turns_without_a_number_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(dialogues, "PART_TURNS", 4)
    # Invented turns that share a missing conversation id and have no numbers.
    turns = [(None, None, "Ann" if n % 2 else "Bo", f"says {n:02}") for n in range(18)] * 2
    rows = dialogues.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {row.part for row in rows} == set(range(5)) and max(row.n_turns for row in rows) == 4
    own = sorted(row.dialogue[mask.start:mask.end] for row in rows for mask in row.masks)
    assert own == [f"says {n:02}<|im_end|>" for n in range(18)]


def test_parts_of_a_long_conversation_keep_context_and_speakers(spark, monkeypatch):
    monkeypatch.setattr(dialogues, "PART_TURNS", 3)
    # An invented chat in which Cy speaks only once.
    turns = [(1, 0, "system", "be kind"), (1, 1, "Cy", "hello")] + [(1, 10 * n, "Ann" if n % 2 else "Bo", f"says {n:02}") for n in range(1, 11)]
    rows = {(row.part, row.speaker): row for row in dialogues.perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {(part, name) for part in range(4) for name in ("Ann", "Bo", "Cy")}
    for (part, name), row in rows.items():
        said = [one.split("\n")[1].removesuffix("<|im_end|>") for one in row.dialogue.split("<|im_start|>")[1:]]
        first = max(3 * part - 3, 0)
        assert said == ["be kind"] * (first > 0) + [text for _, _, _, text in turns[first: 3 * part + 3]]
        new = [text + "<|im_end|>" for _, _, speaker, text in turns[3 * part: 3 * part + 3] if speaker == name]
        assert [row.dialogue[mask.start:mask.end] for mask in row.masks] == new and (row.n_turns, row.n_own) == (3, len(new))


def test_licence_names_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = ODD + ["The MIT License. Not mit licenses; the Apache-License!", notice, "GNU General\nPublic License", "granted copy of software"]
    docs = documents(spark, texts)
    rows = {row.text: row.found for row in docs.select("text", licenses.scan(docs).alias("found")).collect()}
    assert [(place.at, place.label) for place in rows[texts[-4]].places] == [(1, "mit"), (7, "apache")]
    assert {one.label for one in rows[notice].notices} == {"mit"} and not rows[notice].places
    assert [(place.at, place.label) for place in rows[texts[-2]].places] == [(1, "gpl")]
    assert not rows[texts[-1]].notices
    assert all(found.n_words == len(words_of(text)) for text, found in rows.items())


def test_shortened_licence_notices(spark):
    # Made-up texts: no other document holds the rest of the notices, and some of their words stand elsewhere.
    texts = ["Permission is hereby granted, free of charge", "copies of associated documentation files. " + PROSE + " Permission is hereby granted free of charge.",
             "charge of free granted hereby is permission", "x GNU Lesser General Public License"]
    docs = documents(spark, texts)
    rows = {row.text: [(one.label, one.start) for one in row.found.notices] for row in docs.select("text", licenses.scan(docs).alias("found")).collect()}
    assert [rows[text] for text in texts] == [[("mit", 0)], [("mit", len(words_of(texts[1])) - 7)], [], [("lgpl", 1 - 18)]]


def test_contamination_equals_a_window_search(spark):
    items = [(1, PROSE[:200]), (2, "Two words"), (3, None), (4, "..."), (None, PROSE[300:420]), (1, PROSE[:200])]
    near = " ".join("changed" if n in (7, 15) else word for n, word in enumerate(words_of(PROSE[:150])))
    texts = ODD + ["see " + PROSE[20:120].upper(), "two Words, two words", PROSE[40:60], near]
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contamination(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1
    found = {row.doc_id: row for row in rows}
    for number, text in enumerate(texts):
        words, hit, names = words_of(text), set(), set()
        for name, item in items:
            wanted = words_of(item)
            size = min(10, len(wanted))
            for start in range(len(wanted) - size + 1) if size else ():
                places = [at for at in range(len(words) - size + 1) if words[at:at + size] == wanted[start:start + size]]
                hit |= {at + k for at in places for k in range(size)}
                names |= {"" if name is None else str(name)} if places else set()
        row = found[None if number == 3 else number]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names)), text
    assert found[len(texts) - 1].near_items == ["1"]
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(row.n_hit == 0 for row in rows)


def test_edited_benchmark_items_are_near_matches(spark):
    item = "amber birch cedar dune ember fjord grove heath islet jetty".split()  # made up, as are its edited copies
    replaced = [item[:k] + ["other"] + item[k + 1:] for k in range(10)]
    inserted = [item[:k] + ["more"] + item[k:] for k in range(3, 8)]
    twice = replaced[4] + ["filler"] * 50 + replaced[5]
    texts = [" ".join(words) for words in [*replaced, *inserted, twice, item[:5], item[:3] + ["filler"] * 50 + item[3:6] + ["filler"] * 50 + item[6:]]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decontamination.contamination(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {row.doc_id for row in rows if row.near_items} == set(range(16)) and not any(row["items"] for row in rows)


def test_large_join_sides_give_the_same_contamination(spark, monkeypatch):
    docs, benchmark = documents(spark, ODD), spark.createDataFrame([(1, PROSE[:200])], "item_id long, text string")
    wanted = sorted(map(str, decontamination.contamination(docs, benchmark).collect()))
    monkeypatch.setattr("sluice.llm.common.SMALL_ROWS", -1)
    assert sorted(map(str, decontamination.contamination(docs, benchmark).collect())) == wanted


def test_benchmark_items_at_any_place_of_a_document(spark):
    item = [f"term{n}" for n in range(2 * decontamination.BLOCK + 9)]  # made up, longer than two blocks of places
    texts = [["filler"] * before + item + ["filler"] for before in (0, 1, decontamination.BLOCK - 1, decontamination.BLOCK, 75)]
    texts += [item[20:], item[-10:], item[-9:], ["filler"] * 70 + item[:10], [], item[5:40]]
    rows = [(None if n == 1 else n, " ".join(words)) for n, words in enumerate(texts)] + [(0, " ".join(texts[0])), (99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string")).collect()
    whole = len(item)
    wanted = {0: whole, None: whole, 2: whole, 3: whole, 4: whole, 5: whole - 20, 6: 10, 7: 0, 8: 10, 9: 0, 10: 35, 99: 0}
    assert sorted((str(row.doc_id), row.n_hit) for row in found) == sorted((str(n), hit) for n, hit in [*wanted.items(), (0, whole)])


def test_words_of_benchmark_items_are_not_shuffled(spark, monkeypatch):
    plans, write = {}, decontamination.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, name)

    monkeypatch.setattr(decontamination, "stored", noted)
    decontamination.contamination(documents(spark, ODD), spark.createDataFrame([(1, PROSE[:200])], "item_id long, text string"))
    # neither alignments nor postings are broadcast, as both grow with the documents
    # alignments and postings meet first; the words of the items join above that shuffle
    assert 0 < plans["placed"].index("BroadcastHashJoin [item") < plans["placed"].index("SortMergeJoin [row")


def similar_rows():
    rng = random.Random(9)
    base = [f"w{rng.randint(0, 10_000)}" for _ in range(200)]
    copies = []
    for _ in range(30):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(200)] = f"new{rng.randint(0, 10_000)}"
        copies.append(" ".join(words))
    return ODD + copies + copies[:5] + [" ".join(f"v{rng.randint(0, 10_000)}" for _ in range(80)) for _ in range(20)]


@pytest.mark.parametrize("block", [500_000, 100])
def test_similarity_join_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_texts, "BLOCK_SHINGLES", block)
    texts = similar_rows()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {row.doc_id: row for row in similar_texts.similarity_classes(docs).collect()}
    assert len(rows) == len(texts)
    sets = [frozenset(tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))) if (words := words_of(text)) else None for text in texts]
    linked = [[b for b in range(len(texts)) if sets[a] and sets[b] and (texts[a] == texts[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))] or [a] for a in range(len(texts))]
    lowest = list(range(len(texts)))
    for _ in texts:
        lowest = [min(lowest[b] for b in near) for near in linked]
    for number, text in enumerate(texts):
        assert rows[number].class_id == lowest[number]
        assert rows[number].n_links == len({texts[b] for b in linked[number]} - {text})


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, similar_rows())
    kept = similar_texts.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where(F.col("text") == PROSE).count() == 1
    assert kept.where("text is null or trim(text) = ''").count() == 3
    assert similar_texts.keep_one_of_each(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(n, n + 1) for n in range(0, 60)] + [(100, 101), (102, 101), (7, 7)]
    found = {row.node: row.root for row in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(61)} | {n: 100 for n in (100, 101, 102)}


def held_out(docs, column, modulus, fold):
    return [row for row in docs.collect() if zlib.crc32(str(row.doc_id).encode()) % modulus == fold and row[column] is not None]


def test_languages_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = {row.doc_id: row for row in language.document_languages(spark, tables).collect()}
    known = held_out(spark.read.parquet(os.path.join(tables, "documents.parquet")), "lang", 4, 2)
    assert all(rows[row.doc_id].held_out for row in known)
    assert np.mean([rows[row.doc_id].lang_pred == row.lang for row in known]) > 0.95


@pytest.mark.parametrize("query, label, least", [(toxicity.document_toxicity, "toxic", 0.93), (quality_model.document_quality, "quality", 0.95)])
def test_labels_of_held_out_documents(spark, data_root, query, label, least):
    tables = os.path.join(data_root, "sf0.1")
    rows = {row.doc_id: row for row in query(spark, tables).collect()}
    known = held_out(spark.read.parquet(os.path.join(tables, "labels.parquet")), label, 5, 0)
    assert np.mean([rows[row.doc_id].predicted == row[label] for row in known]) > least


def test_classifiers_on_odd_texts_and_without_training_rows(spark):
    docs = documents(spark, ODD)
    languages = language.predictor(spark, language.train([("en", "the cat and the dog"), ("de", "der Hund und die Katze")] * 5))
    for row in docs.select("text", languages("text").alias("found")).collect():
        assert (row.found.lang == "und") == (re.search(r"[^\W\d_]", row.text or "") is None) and 0 <= row.found.score <= 1
    assert {row[0].lang for row in docs.select(language.predictor(spark, language.train([]))("text")).collect()} == {"und"}
    for score in (quality_model.scorer(spark, quality_model.train([])), toxicity.scorer(spark, toxicity.train([])),
                  quality_model.scorer(spark, quality_model.train([(1, PROSE), (0, "***")])), toxicity.scorer(spark, toxicity.train([(1, "you fool"), (0, PROSE)]))):
        assert all(0 <= row[0] <= 1 for row in docs.select(score("text")).collect())


def test_digest_query_covers_every_document(spark, small):
    rows = byte_bpe.token_digests(spark, small).collect()
    texts = {row.doc_id: row.text for row in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()}
    assert len(rows) == len(texts)
    assert all(row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest() for row in rows)


def test_pipeline_keeps_columns_until_the_last_stage(spark, odd):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert all(stage(spark, docs, odd).columns == docs.columns for _, stage in corpus_pipeline.STAGES[:-1])
    assert corpus_pipeline.run(spark, odd).where("not decodes").count() == 0
