"""Table operators: membership indexes, sharding, keyed change logs, paging."""
