"""Spelling variants: words one edit apart, each led back to its most common form.

A word with one position left out is a pair of trie nodes: the prefix before the gap in the trie of
all words, and the suffix after it in the trie of all reversed words. Words that differ in one letter
share such a pair. A word that lacks the letter has the same pair at a place between two letters.
So equality joins on two integers find all words one edit apart, and nothing else.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.tables import materialize
from vigilo.llm.tries import trie_nodes
from vigilo.llm.words import text_column

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SMALL = {n: n + 32 for n in range(ord("A"), ord("Z") + 1)}
#: Shorter and rarer words are left out; a form is at least so many times as common as its variant.
LEAST_LENGTH, LEAST_COUNT, TIMES = 6, 5, 5
#: One occurrence in so many loses a letter, so that a check has known misspellings to find.
SLIP = 199


def with_slip(word: str, place: object) -> str:
    """The word as the text of this place spells it: where the checksum says so, one letter is missing."""
    number = zlib.crc32(f"{place}:{word}".encode())
    if number % SLIP:
        return word
    at = number % len(word)
    return word[:at] + word[at + 1 :]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in all texts, slips included.

    Null and empty texts have no words; a null doc_id counts as an empty one in the checksum.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_column(batch, "text"), strict=True):
                place = "" if doc_id is None else doc_id
                for run, n in Counter(LETTERS.findall(text.as_py())).items():
                    total[with_slip(run.translate(SMALL), place)] += n
            long = {w: n for w, n in total.items() if len(w) >= LEAST_LENGTH}
            yield pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())], ["word", "n"])

    counts = docs.select("doc_id", "text").mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def numbered_words(words: DataFrame) -> DataFrame:
    """``id, word, n, before, after``: each word's nodes in the trie of words and in that of reversed words."""
    before = trie_nodes(words).withColumnRenamed("nodes", "before")
    after = trie_nodes(words.select(F.reverse("word").alias("word"))).select(F.reverse("word").alias("word"), F.reverse("nodes").alias("after"))
    return words.join(before, "word").join(after, "word")


def near_words(words: DataFrame) -> DataFrame:
    """``id, other, other_n`` for each two of the numbered words that are one edit apart.

    Words that share a pair of nodes differ in a single letter, so a pair has as many words as the
    alphabet has letters, at most.
    """
    # Leaving out either of two equal neighbours gives the same word; only the first of them counts as left out.
    gap = "struct(before[at] AS before, after[at + 1] AS after, at = 0 OR substring(word, at + 1, 1) <> substring(word, at, 1) AS fresh)"
    gaps = words.select("id", "n", F.expr(f"inline(transform(sequence(0, length(word) - 1), at -> {gap}))"))
    whole = words.select(F.col("id").alias("other"), F.col("n").alias("other_n"), F.explode(F.arrays_zip("before", "after")).alias("pair")).select("other", "other_n", "pair.before", "pair.after")
    changed = gaps.select(F.col("id").alias("other"), F.col("n").alias("other_n"), "before", "after")
    replaced = gaps.join(changed, ["before", "after"]).where("id <> other").select("id", "other", "other_n")
    dropped = materialize(gaps.where("fresh").join(whole, ["before", "after"]).select("id", "n", "other", "other_n"))
    added = dropped.select(F.col("other").alias("id"), F.col("id").alias("other"), F.col("n").alias("other_n"))
    return replaced.unionByName(dropped.select("id", "other", "other_n")).unionByName(added)


def roots(forms: DataFrame) -> DataFrame:
    """``id, root``: where the chain ``id, form`` ends. Each round doubles the steps taken; chains have no loops."""
    reached = materialize(forms.select("id", F.coalesce("form", "id").alias("root")))
    while True:
        onward = reached.where("id <> root").select(F.col("id").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of the texts of ``doc_id, text``.

    ``n_near`` counts the words one edit away. ``form`` is the most common of them (of equally common
    ones the first in code-point order) if it is ``TIMES`` times as common as the word, else null.
    ``root`` is where the chain of forms ends. Without texts the result is empty. Other columns are ignored.
    """
    words = materialize(numbered_words(materialize(word_counts(docs))))
    best = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = near_words(words).groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= TIMES * F.col("n")
    known = words.select("id", "word", "n").join(near, "id", "left")
    forms = materialize(known.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.n")).alias("form_n")))
    names = words.select(F.col("id").alias("named"), F.col("word").alias("name"))
    found = forms.join(roots(forms), "id")
    found = found.join(names, found.form == names.named, "left").withColumn("form", F.col("name")).drop("name", "named")
    return found.join(names, found.root == names.named).select("word", "form", F.col("name").alias("root"), "n", "n_near", "form_n")
