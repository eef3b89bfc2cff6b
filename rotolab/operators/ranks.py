"""Points and places of groups whose teams lie in neighbouring rows.

A group is one table of standings: a league-season, a date of it, or a simulated season.
There are many more groups than teams in one, so a window for each category would sort every
row ten times over.  Here all groups of a batch are ranked together in NumPy, and nothing
but the current batch and an unfinished group is held in memory.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need NumPy and PyArrow, not this package


def starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """The first row of every run of rows with equal ``keys``; nulls equal each other."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for column in map(table.column, keys):
        here, last = column[1:], column[:-1]
        alike = pc.fill_null(pc.equal(here, last), False)
        if column.null_count:
            alike = pc.or_(alike, pc.and_(here.is_null(), last.is_null()))
        new[1:] |= ~alike.to_numpy()
    return np.flatnonzero(new)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a group ends, with the first row of each group."""
    waiting: list[pa.Table] = []  # the group that may go on in the next batch
    for batch in batches:
        table = pa.concat_tables([*waiting, pa.Table.from_batches([batch])]).combine_chunks()
        first = starts(table, keys)
        if len(first) > 1:
            yield table.slice(0, first[-1]), first[:-1]
        waiting = [table.slice(first[-1])] if len(first) else []
    for table in waiting:
        yield table, starts(table, keys)


def ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending ranks from 1 along the last axis, and how many share each; NaN ranks last."""
    order, at = values.argsort(axis=-1), np.arange(values.shape[-1])
    ordered = np.take_along_axis(values, order, -1)
    new = np.ones(values.shape, bool)
    np.not_equal(ordered[..., 1:], ordered[..., :-1], out=new[..., 1:])
    first, tied = np.broadcast_to(at, values.shape), np.ones(values.shape, int)
    if not new.all():
        ends = np.ones(values.shape, bool)
        ends[..., :-1] = new[..., 1:]
        first = np.maximum.accumulate(np.where(new, at, 0), axis=-1)
        tied = np.minimum.accumulate(np.where(ends, at, len(at))[..., ::-1], axis=-1)[..., ::-1] - first + 1
    rank, shared = np.empty(values.shape, int), np.empty(values.shape, int)
    np.put_along_axis(rank, order, first + 1, -1)
    np.put_along_axis(shared, order, tied, -1)
    return rank, shared


def same_size(first: np.ndarray, n_rows: int) -> Iterator[np.ndarray]:
    """Row numbers of all groups with equally many rows, one group in a line."""
    sizes = np.diff(first, append=n_rows)
    for size in np.unique(sizes):
        yield first[sizes == size][:, None] + np.arange(size)


def scorer(keys: Sequence[str], merits: Sequence[str], groups: Sequence[Sequence[int]], kept: Sequence[str], columns: Sequence[str]) -> Callable:
    """A function for ``mapInArrow`` that scores every group of rows with equal ``keys``.

    ``merits`` name a column for each category that grows with merit and is null for teams not
    ranked there; ``groups`` are the categories (by position) of each points group.  The
    result has the columns ``kept``, then ``columns``: points of each category, number of ranked teams
    of each, points of each group, total, place and mean place.  Teams ranked nowhere are dropped.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first in whole_groups(batches, keys):
            merit = np.stack([table.column(m).to_numpy() for m in merits])
            points, among = np.empty(merit.shape), np.empty(merit.shape, int)
            sums = np.empty((len(groups) + 1, table.num_rows))
            place, place_avg = np.empty(table.num_rows, np.int32), np.empty(table.num_rows)
            for rows in same_size(first, table.num_rows):
                part = merit[:, rows]
                ranked = ~np.isnan(part)
                rank, tied = ranks(part)
                got = np.where(ranked, rank + (tied - 1) / 2, 0.0)
                points[:, rows], among[:, rows] = got, ranked.sum(axis=-1, keepdims=True)
                by_group = np.stack([got[list(g)].sum(axis=0) for g in groups])
                total = by_group.sum(axis=0)
                sums[:, rows] = [*by_group, total]
                rank, tied = ranks(np.where(ranked.any(axis=0), -total, np.nan))
                place[rows], place_avg[rows] = rank, rank + (tied - 1) / 2
            missing = np.isnan(merit)
            found = [pa.array(p, mask=m) for p, m in zip(points, missing)] + [pa.array(a, mask=m) for a, m in zip(among, missing)]
            out = pa.Table.from_arrays([*map(table.column, kept), *found, *map(pa.array, sums), pa.array(place), pa.array(place_avg)], [*kept, *columns])
            yield from (out.filter(pa.array(~missing.all(axis=0))) if missing.all(axis=0).any() else out).to_batches()

    return score
