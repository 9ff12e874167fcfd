"""Numbers for the trie nodes of a large vocabulary, given out by Spark tasks side by side.

Words are dealt out in ranges of their order. A trie node whose words lie in two ranges is a prefix of
the later range's first word, so the nodes above first words get their numbers beforehand and every
other node belongs to one task, which numbers it alone.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.tables import materialize

#: Every range has room for so many nodes of its own.
ROOM = 1 << 36


def trie_nodes(words: DataFrame) -> DataFrame:
    """``word, id, nodes``: the number of each prefix of each distinct word, from the empty one to the word itself.

    Two words have the same number at a place only if they share the prefix that ends there. Ids ascend
    with the words in code-point order. What passes through the driver is one word for each range, so it
    grows with the number of tasks only.
    """
    ranges = materialize(words.select("word").repartitionByRange("word").withColumn("range", F.spark_partition_id()))
    shared: dict[tuple[int, str], int] = {}
    for head in sorted(r.head for r in ranges.groupBy("range").agg(F.min("word").alias("head")).collect()):
        node = 0
        for letter in head:
            node = shared.setdefault((node, letter), -1 - len(shared))

    def numbered(key: tuple, group: pa.Table) -> pa.Table:
        group, base = group.sort_by("word"), (key[0].as_py() + 1) * ROOM
        own: dict[tuple[int, str], int] = {}
        out = []
        for word in group["word"].to_pylist():
            nodes = [0]
            for letter in word:
                step = (nodes[-1], letter)
                nodes.append(shared[step] if step in shared else own.setdefault(step, base + len(own)))
            out.append(nodes)
        ids = pa.array(range(base, base + len(group)), pa.int64())
        return pa.table({"word": group["word"], "id": ids, "nodes": pa.array(out, pa.list_(pa.int64()))})

    return ranges.groupBy("range").applyInArrow(numbered, "word string, id long, nodes array<long>")
