"""Exact order statistics of many groups at once, and how far the distributions of two windows lie apart.

Each row belongs to several groups: its model and all models, unsliced and in every slice. Instead of a
copy per group, a value moves once, packed with the other values of its window and column. One task then
counts each distinct value of these by model and slice, and reads the results of all groups from these counts.

Where a window has more rows than a task should order, columns are also cut into value ranges. The groups'
counts in each range are taken first, so that each range knows how many rows of a group lie below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilo.functions.scalars import valid_value, window_bounds
from vigilo.operators.groups import WINDOW_START, Grouping, key_names, with_cell_keys
from vigilo.sources.tables import materialize

#: So many rows are packed together, and there is a value range for each so many rows that would meet in a task.
PACKED, ORDERED = 1 << 18, 10_000_000
#: An array of this length may be mostly empty.
KEY_PLACES = 1 << 22
PLACE = ["_window", "_column", "_range"]


def joined(batches: Iterator[pa.RecordBatch], size: int = PACKED) -> Iterator[pa.Table]:
    """Small batches as tables of at least ``size`` rows, but for the last."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def packed_values(values: DataFrame, g: Grouping, count: int, cuts: list[list[float]]) -> DataFrame:
    """The valid values of columns ``_v0, _v1, ...`` by window, column and range, many to a row.

    ``codes`` says which of ``names`` each value has as its model and in each slice.
    """
    keys = [c for c in g.cell_cols() if c != WINDOW_START]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in joined(batches):
            coded = [table[c].combine_chunks().dictionary_encode("encode") for c in ["_window", *keys]]
            names = [c.dictionary.to_pylist() for c in coded[1:]]
            windows, *codes = [c.indices.to_numpy(zero_copy_only=False).astype(_code_type(c.dictionary)) for c in coded]
            order = np.argsort(windows, kind="stable")
            starts = coded[0].dictionary.to_pylist()
            out = {c: [] for c in (*PLACE, "values", "codes")}
            for k in range(count):
                value = table[f"_v{k}"].to_numpy()
                rows, place = order[~np.isnan(value[order])], windows
                if cuts[k]:
                    place = windows * np.int64(len(cuts[k]) + 1) + np.searchsorted(cuts[k], value)
                    rows = rows[np.argsort(place[rows], kind="stable")]
                ends = np.flatnonzero(np.diff(place[rows].astype(np.int64), append=-1)) + 1 if len(rows) else []
                for part in np.split(rows, ends[:-1]) if len(rows) else []:
                    window, piece = divmod(int(place[part[0]]), len(cuts[k]) + 1)
                    for c, x in zip(out, (starts[window], k, piece, value[part].tobytes(), b"".join(c[part].tobytes() for c in codes)), strict=True):
                        out[c].append(x)
            arrays = [pa.array(out[c], t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([names] * len(arrays[0]), pa.list_(pa.list_(pa.string())))], [*out, "names"])

    return values.mapInArrow(pack, "_window long, _column int, _range int, values binary, codes binary, names array<array<string>>")


def _code_type(names: list | pa.Array) -> np.dtype:
    """The smallest type for codes of so many names."""
    return np.min_scalar_type(max(len(names) - 1, 0))


def _unpacked(rows: pa.Table, keys: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[list[str | None]]]:
    """The distinct values of packed rows in order, the place of each value among them, and the values' codes with what these stand for."""
    known = [{} for _ in range(keys)]
    values, codes = [], [[] for _ in range(keys)]
    for value, code, names in zip(rows["values"], rows["codes"], rows["names"].to_pylist(), strict=True):
        values.append(np.frombuffer(value.as_buffer(), np.float64))
        data, at = code.as_buffer(), 0
        for ids, some, all_codes in zip(known, names, codes, strict=True):
            own = np.frombuffer(data, _code_type(some), len(values[-1]), at)
            all_codes.append(np.array([ids.setdefault(n, len(ids)) for n in some], np.int32)[own])
            at += own.nbytes
    coded = pa.array(np.concatenate(values) + 0.0).dictionary_encode()  # -0.0 + 0.0 is 0.0
    distinct = coded.dictionary.to_numpy()
    order = np.argsort(distinct)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[coded.indices.to_numpy()], [np.concatenate(c) for c in codes], [list(ids) for ids in known]


def counted_keys(key: np.ndarray, size: int, counts: list[np.ndarray | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct keys below ``size`` in order, with the sum of each of ``counts``, the first of which is never 0; None counts 1 each."""
    distinct = None
    if size > min(8 * len(key), max(len(key), KEY_PLACES)):  # too many possible keys for an array with a place for each
        distinct, key = np.unique(key, return_inverse=True)
        size = len(distinct)
    sums = [np.bincount(key, n, size).astype(np.int64) for n in counts]
    held = np.flatnonzero(sums[0])
    return held if distinct is None else distinct[held], [n[held] for n in sums]


def _groups(rows: pa.Table, g: Grouping, before: np.ndarray | None = None) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each kind of group: the groups' keys, where each begins among all groups' distinct values, these values, and how often each occurs.

    ``before`` marks packed rows; how often a value occurs in those is a second count.
    """
    with_model = g.model_col is not None
    distinct, place, codes, names = _unpacked(rows, with_model + len(g.slices))
    counts = [None]
    if before is not None:
        counts.append(np.repeat(before, [len(v.as_buffer()) // 8 for v in rows["values"]]).astype(np.float64))
    one = np.zeros(len(place), np.int32)
    model, model_names = (codes[0], [(n, False) for n in names[0]]) if with_model else (one, [()])
    slices = [(codes[with_model + i], [(text, n) for n in names[with_model + i]]) for i, text in enumerate(g.slices)]
    for i, (part, part_names) in enumerate(slices or [(one, [(None, None)])]):
        # Values are counted once by model and slice; wider groups add up these counts.
        fine = len(distinct) * len(part_names)
        key, n = counted_keys(model * np.int64(fine) + part * np.int64(len(distinct)) + place, fine * len(model_names), counts)
        wider = [(key, model_names, part_names)]
        if i == 0 and slices:
            wider.append((key // fine * len(distinct) + key % len(distinct), model_names, [(None, None)]))
        if with_model and g.pooled:
            wider += [(k % (len(distinct) * len(p)), [(None, True)], p) for k, _, p in wider]
        for k, m, p in wider:
            found, sums = counted_keys(k, len(distinct) * len(m) * len(p), n)
            group, value = np.divmod(found, len(distinct))
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            yield [m[k // len(p)] + p[k % len(p)] for k in group[starts].tolist()], starts, distinct[value], sums


def _key_schema(g: Grouping) -> list[tuple[str, pa.DataType]]:
    return [(c, pa.bool_() if c == "all_models" else pa.string()) for c in key_names(g) if c != WINDOW_START]


def _packed_by_place(df: DataFrame, g: Grouping, columns: list[str], most: int) -> tuple[DataFrame, bool]:
    """The packed values of some columns, and whether these are cut into ranges because a window has more than ``most`` rows."""
    keyed = with_cell_keys(df, g)
    window = F.unix_micros(WINDOW_START) if g.timestamp_col is not None else F.lit(0).cast("long")
    keys = [c for c in g.cell_cols() if c != WINDOW_START]
    valid = [valid_value(c, df.schema[c].dataType).cast("double").alias(f"_v{k}") for k, c in enumerate(columns)]
    values = keyed.select(window.alias("_window"), *keys, *valid)
    largest = values.groupBy("_window").count().agg(F.max("count")).first()[0] or 0
    ranges = -(-largest // most)
    cuts = [[] for _ in columns]
    if ranges > 1 and columns:
        at = [k / ranges for k in range(1, ranges)]
        cuts = [sorted(set(c or [])) for c in values.agg(*[F.percentile_approx(f"_v{k}", at, 10 * ranges) for k in range(len(columns))]).first()]
    packed = packed_values(values, g, len(columns), cuts)
    return (materialize(packed), True) if ranges > 1 else (packed, False)


def _keys_of(place: tuple, groups: list[tuple], schema: list[tuple[str, pa.DataType]]) -> list[pa.Array]:
    return [pa.array([p.as_py()] * len(groups), t) for p, t in zip(place, (pa.int64(), pa.int32(), pa.int32()), strict=True)] + [
        pa.array([k[i] for k in groups], t) for i, (_, t) in enumerate(schema)]


def _column_name(columns: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in columns]), F.col("_column") + 1).alias("column_name")


def _in_bins(edges: list[float], starts: np.ndarray, value: np.ndarray, n: np.ndarray) -> pa.ListArray:
    """How many values of each group lie in each bin; a value's bin is the number of edges below it."""
    bins = len(edges) + 1
    group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(value)))
    counts = np.bincount(group * bins + np.searchsorted(edges, value), n, len(starts) * bins).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1, dtype=np.int32) * bins), pa.array(counts))


def _added(counts: str) -> Column:
    """The bin counts of all value ranges added up."""
    every = F.collect_list(counts)
    return F.aggregate(every, F.transform(every[0], lambda _: F.lit(0).cast("long")), lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias(counts)


def order_statistics(df: DataFrame, g: Grouping, columns: list[str], shares: tuple[float, ...], most: int = ORDERED,
                     edges: tuple[dict[str, list[float]], ...] = ()) -> DataFrame:
    """Per group and column with a valid value: the values at and around the positions ``share * (n - 1)``, interpolated, as ``q0, q1, ...``.

    Each of ``edges`` names the bin edges of some columns, and adds an array with the number of values in each bin: ``bins0, bins1, ...``.
    """
    cuts = [[np.sort(e.get(c, [])) for c in columns] for e in edges]
    binned = [f"bins{i}" for i in range(len(cuts))]
    packed, ranged = _packed_by_place(df, g, columns, most)
    schema = _key_schema(g)
    names = [c for c, _ in schema]
    bounds = [f"{side}{i}" for i in range(len(shares)) for side in ("_lo", "_hi")]
    types = ", ".join(f"{c} {'boolean' if t == pa.bool_() else 'string'}" for c, t in schema)

    def counted(place: tuple, rows: pa.Table) -> pa.Table:
        return pa.concat_tables(pa.table([*_keys_of(place, groups, schema), pa.array(np.add.reduceat(n, starts))], [*PLACE, *names, "n"]) for groups, starts, _, (n,) in _groups(rows, g))

    def read(place: tuple, rows: pa.Table, lower: pa.Table | None = None) -> pa.Table:
        known = {} if lower is None else {tuple(r[c] for c in names): (r["below"], r["total"]) for r in lower.to_pylist()}
        out = []
        for groups, starts, value, (n,) in _groups(rows, g) if rows.num_rows else ():
            sizes, upto = np.add.reduceat(n, starts), np.cumsum(n)
            below, total = (np.zeros(len(sizes), np.int64), sizes) if lower is None else np.array([known[k] for k in groups]).T
            found = []
            for share in shares:
                position = share * (total - 1)
                for k in (np.floor(position), np.ceil(position)):
                    inside = k.astype(np.int64) - below
                    here = (inside >= 0) & (inside < sizes)
                    at = np.searchsorted(upto, upto[starts] - n[starts] + np.where(here, inside, 0), side="right")
                    found.append(pa.array(value[at], pa.float64(), mask=~here))
            found += [_in_bins(c[place[1].as_py()], starts, value, n) for c in cuts]
            out.append(pa.table([*_keys_of(place, groups, schema), pa.array(total, pa.int64()), *found], [*PLACE, *names, "total", *bounds, *binned]))
        return pa.concat_tables(out)

    result = f"_window long, _column int, _range int, {types}, total long, {', '.join([*[f'{b} double' for b in bounds], *[f'{b} array<long>' for b in binned]])}"
    if ranged:
        counts = packed.groupBy(*PLACE).applyInArrow(counted, f"_window long, _column int, _range int, {types}, n long")
        group = Window.partitionBy("_window", "_column", *names)
        lower = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        places = counts.select(*PLACE, *names, F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"), F.sum("n").over(group).alias("total"))
        parts = packed.groupBy(*PLACE).cogroup(places.groupBy(*PLACE)).applyInArrow(read, result)
        parts = parts.groupBy("_window", "_column", *names).agg(F.max("total").alias("total"), *[F.max(b).alias(b) for b in bounds], *map(_added, binned))
    else:
        parts = packed.groupBy(*PLACE).applyInArrow(lambda place, rows: read(place, rows), result)
    start = [F.timestamp_micros("_window").alias(WINDOW_START)] if g.timestamp_col is not None else []
    between = [(F.col(f"_lo{i}") + (share * (F.col("total") - 1) - F.floor(share * (F.col("total") - 1))) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
               for i, share in enumerate(map(F.lit, shares))]
    return parts.select(*start, *names, _column_name(columns), *between, *binned)


def consecutive_gaps(df: DataFrame, g: Grouping, columns: list[str], most: int = ORDERED) -> DataFrame:
    """How far the distribution functions of a group's values in a window and in the one before lie apart.

    Per window, group, column and value range: the largest ``gap`` at a value, the ``area`` between both functions
    up to the next range, and the groups' numbers of values, ``cur_total`` and ``cmp_total``. A group that has values
    in one of the two windows only has rows too.
    """
    packed, ranged = _packed_by_place(df, g, columns, max(most // 2, 1))
    after = F.unix_micros(window_bounds(F.timestamp_micros("_window"), g.granularity)[1])
    sides = F.array(*[F.struct(w.alias("_window"), F.lit(old).alias("_before")) for w, old in ((F.col("_window"), False), (after, True))])
    packed = packed.select(F.inline(sides), *[c for c in packed.columns if c != "_window"])
    schema = _key_schema(g)
    names = [c for c, _ in schema]
    keys = "_window long, _column int, _range int, " + ", ".join(f"{c} {'boolean' if t == pa.bool_() else 'string'}" for c, t in schema)
    both = lambda rows: _groups(rows, g, rows["_before"].to_numpy())

    def counted(place: tuple, rows: pa.Table) -> pa.Table:
        return pa.concat_tables(pa.table([*_keys_of(place, groups, schema), *[pa.array(np.add.reduceat(c, starts)) for c in (n - old, old)], pa.array(value[starts])],
                                         [*PLACE, *names, "cur", "cmp", "least"]) for groups, starts, value, (n, old) in both(rows))

    def measure(place: tuple, rows: pa.Table, lower: pa.Table | None = None) -> pa.Table:
        fields = ("cur_below", "cmp_below", "cur_total", "cmp_total", "next_least")
        known = {} if lower is None else {tuple(r[c] for c in names): [r[f] for f in fields] for r in lower.to_pylist()}
        out = []
        for groups, starts, value, (n, old) in both(rows) if rows.num_rows else ():
            sizes = np.diff(starts, append=len(value))
            way = np.diff(value, append=0.0)
            last, shares, totals = starts + sizes - 1, [], []
            way[last] = 0.0 if lower is None else [0.0 if known[k][4] is None else known[k][4] - v for k, v in zip(groups, value[last].tolist(), strict=True)]
            for i, c in enumerate((n - old, old)):
                upto, total = np.cumsum(c), np.add.reduceat(c, starts)
                below = upto[starts] - c[starts]
                if lower is not None:
                    below, total = below - [known[k][i] for k in groups], np.array([known[k][2 + i] for k in groups])
                shares.append((upto - np.repeat(below, sizes)) / np.repeat(np.maximum(total, 1), sizes))
                totals.append(pa.array(total, pa.int64()))
            gap = np.abs(shares[0] - shares[1])
            area = np.bincount(np.repeat(np.arange(len(sizes)), sizes), gap * way)  # adds up in the order of values
            out.append(pa.table([*_keys_of(place, groups, schema), pa.array(np.maximum.reduceat(gap, starts)), pa.array(area), *totals],
                                [*PLACE, *names, "gap", "area", "cur_total", "cmp_total"]))
        return pa.concat_tables(out)

    result = f"{keys}, gap double, area double, cur_total long, cmp_total long"
    if ranged:
        counts = packed.groupBy(*PLACE).applyInArrow(counted, f"{keys}, cur long, cmp long, least double")
        group = Window.partitionBy("_window", "_column", *names)
        lower = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        places = counts.select(*PLACE, *names, *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in ("cur", "cmp")],
                               *[F.sum(c).over(group).alias(f"{c}_total") for c in ("cur", "cmp")], F.lead("least").over(group.orderBy("_range")).alias("next_least"))
        parts = packed.groupBy(*PLACE).cogroup(places.groupBy(*PLACE)).applyInArrow(measure, result)
    else:
        parts = packed.groupBy(*PLACE).applyInArrow(lambda place, rows: measure(place, rows), result)
    return parts.select(F.timestamp_micros("_window").alias(WINDOW_START), *names, _column_name(columns), "gap", "area", "cur_total", "cmp_total")
