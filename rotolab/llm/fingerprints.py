"""Document fingerprints as invertible Bloom lookup tables over digests of clauses and short lines.

All of this is column expressions, so it runs inside Spark without Python.  A digest goes
into three cells of a table; a cell keeps how many digests it holds and their exclusive
or.  Subtracting two tables cancels what the texts share, and peeling the rest, cell by
cell, recovers the digests in which they differ.  If more differ than the table can tell
apart, the digests are dealt over more and more tables until every table is peeled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A piece of a line ends with a clause of 24 to 60 characters, else with the word that passes 60 (or 20 characters into it).
PIECE = r"[^\n]{24,60}?[.,;:!?|] |[^\n]{60}[^\n ]{0,20} ?|[^\n]+"
CHECK = (1 << 24) - 1  # low bits of a digest that confirm the others
CELLS = 8  # per table and hash function
DEALT = 10  # digests of two texts that meet in a table, at most on average, when one table was too small


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once: the last step of a fold over nothing."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda held, _: held, use)


def _none() -> Column:
    return F.array().cast("array<long>")


def _checked(bits: Column) -> Column:
    high = bits.bitwiseAND(~CHECK)
    return high.bitwiseOR(F.xxhash64(high).bitwiseAND(CHECK))


def piece_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's pieces; null counts as empty."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: _checked(F.xxhash64(p))))


def _in_cell(cell: Column, way: int):
    """Whether a digest belongs to this cell of the ``way``-th hash function."""
    return lambda digest: F.shiftrightunsigned(digest, 24 + 5 * way).bitwiseAND(CELLS - 1) == cell


def _mixed(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(0).cast("long"), lambda held, d: held.bitwiseXOR(d))


def lookup_table(digests: Column, minus: Column | None = None) -> Column:
    """Cells (n, bits) of a table that holds ``digests``, less those of ``minus``."""

    def cell(way):
        def fill(at):
            held = F.filter(digests, _in_cell(at, way))
            if minus is None:
                return _bind(held, lambda d: F.struct(F.size(d).alias("n"), _mixed(d).alias("bits")))
            pair = F.struct(held.alias("a"), F.filter(minus, _in_cell(at, way)).alias("b"))
            return _bind(pair, lambda p: F.struct((F.size(p["a"]) - F.size(p["b"])).alias("n"), _mixed(p["a"]).bitwiseXOR(_mixed(p["b"])).alias("bits")))

        return fill

    cells = F.lit(list(range(CELLS))).cast("array<long>")
    return F.concat(*(F.transform(cells, cell(way)) for way in range(3)))


def table_text(table: Column) -> Column:
    """A table as text: count and digest bits of every cell in hexadecimal."""
    return F.array_join(F.transform(table, lambda c: F.concat(F.lpad(F.hex(c["n"]), 4, "0"), F.lpad(F.hex(c["bits"]), 16, "0"))), "")


def peel(difference: Column) -> Column:
    """The digests in which two subtracted tables differ, or null if peeling gets stuck."""

    def alone(table):
        return F.array_distinct(F.filter(table, lambda c: (F.abs(c["n"]) == 1) & (_checked(c["bits"]) == c["bits"])))

    def step(state, _):
        def less(cell, at):
            shift = (F.shiftright(at, CELLS.bit_length() - 1) * 5 + 24).cast("int")
            here = lambda p: F.call_function("shiftrightunsigned", p["bits"], shift).bitwiseAND(CELLS - 1) == at.bitwiseAND(CELLS - 1)
            take = lambda held, p: F.struct((held["n"] - p["n"]).alias("n"), held["bits"].bitwiseXOR(p["bits"]).alias("bits"))
            return F.aggregate(F.filter(state["pure"], here), cell, take)

        found = F.concat(state["found"], F.transform(state["pure"], lambda p: p["bits"]))
        more = _bind(F.transform(state["table"], less), lambda t: F.struct(t.alias("table"), alone(t).alias("pure"), found.alias("found")))
        return F.when(F.size(state["pure"]) == 0, state).otherwise(more)

    begin = _bind(difference, lambda t: F.struct(t.alias("table"), alone(t).alias("pure"), _none().alias("found")))
    left = lambda s: F.exists(s["table"], lambda c: (c["n"] != 0) | (c["bits"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * CELLS)), begin, step, lambda s: F.when(~left(s), s["found"]))


def differences(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """The digests that only one of two texts has, recovered by peeling their subtracted tables.

    What one table cannot tell apart is dealt over several by the first bits of the digests.
    Tables that get stuck are split by one bit more, at the latest until each digest is alone.
    """
    minus = F.zip_with(table_a, table_b, lambda x, y: F.struct((x["n"] - y["n"]).cast("int").alias("n"), x["bits"].bitwiseXOR(y["bits"]).alias("bits")))

    def deal(state, bits):
        begins = lambda digest: F.call_function("shiftrightunsigned", digest, 64 - bits)

        def solve(held, at):
            mine = F.struct(*(F.filter(state[x], lambda d: begins(d) == at).alias(x) for x in "ab"))

            def add(pair, found):
                stuck = (F.concat(held[x], F.when(found.isNull(), pair[x]).otherwise(_none())).alias(x) for x in "ab")
                return F.struct(*stuck, F.concat(held["found"], F.coalesce(found, _none())).alias("found"))

            return _bind(mine, lambda pair: _bind(peel(lookup_table(pair["a"], pair["b"])), lambda found: add(pair, found)))

        tables = F.array_distinct(F.transform(F.concat(state["a"], state["b"]), begins))
        begin = F.struct(_none().alias("a"), _none().alias("b"), state["found"].alias("found"))
        return F.when(F.size(tables) == 0, state).otherwise(F.aggregate(tables, begin, solve))

    own_bits = 64 - CHECK.bit_length()  # the others follow from them
    first = F.greatest(F.ceil(F.log2((F.size(a) + F.size(b)) / DEALT)), F.lit(1)).cast("int")
    begin = F.struct(a.alias("a"), b.alias("b"), _none().alias("found"))
    return F.coalesce(peel(minus), F.aggregate(F.sequence(first, F.lit(own_bits)), begin, deal, lambda state: state["found"]))


def likeness(a: Column, b: Column, table_a: Column, table_b: Column) -> Column:
    """Shared share of all pieces of two texts, from 0 to 1; two texts without any are alike."""
    both = F.size(a) + F.size(b)
    return _bind(F.size(differences(a, b, table_a, table_b)), lambda d: F.when(both == 0, 1.0).otherwise((both - d) / (both + d)))
