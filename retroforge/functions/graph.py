"""Molecule and reaction graphs as columns.

A small Python reader (``structure``) turns a text into arrays of atoms and
bonds, in Arrow batches inside each task.  All that is asked of these arrays,
from changed bonds to structure keys, is computed by Spark expressions, so a
corpus of any size is one narrow map stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from retroforge.functions import structure as ST
from retroforge.functions.smiles import let

#: Texts, and characters of texts, read at a time, so that a task's memory does not grow with its batches or molecules.
TEXTS_AT_ONCE = 500
CHARACTERS_AT_ONCE = 1_000_000

#: Atoms as text: carbon or hydrogen.
CARBON_OR_HYDROGEN = r"^(\[[0-9]*)?[CcH](?![a-z])"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def read_in_parts(function, texts: pa.Array) -> pa.Array:
    """``function`` of the texts, ``TEXTS_AT_ONCE`` at a time; null reads as empty."""
    parts = [texts[i:i + TEXTS_AT_ONCE] for i in range(0, max(len(texts), 1), TEXTS_AT_ONCE)]
    return pa.concat_arrays([function(part.fill_null("").to_pylist()) for part in parts])


def cut_by_length(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in parts of about ``CHARACTERS_AT_ONCE``, each with one text at least."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // CHARACTERS_AT_ONCE
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def _reader(function):
    """A column function that applies ``function`` to lists of texts and hands on each part as soon as it is read."""
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in cut_by_length(texts):
                yield read_in_parts(function, part)

    return F.arrow_udf(read, from_arrow_type(function([]).type))


def read_molecule(mol, only_bonds: bool = False) -> Column:
    """Atoms, bonds and neighbours of the text of one molecule, or only its bonds (see ``structure.read_molecules``)."""
    return F.get(_reader(partial(ST.read_molecules, only_bonds=only_bonds))(_c(mol)), F.lit(0))


# ---- small array helpers --------------------------------------------------------

def _last(array: Column) -> Column:
    return F.element_at(array, -1)


def _total(array: Column) -> Column:
    return F.aggregate(array, F.lit(0), lambda total, n: total + n)


def _all_different(array: Column) -> Column:
    return F.size(F.array_distinct(array)) == F.size(array)


# ---- rings ------------------------------------------------------------------------

def ring_through(around: Column, a: Column, b: Column) -> Column:
    """Atoms of the smallest ring that holds the bond between ``a`` and ``b``; null if none does.

    A search in levels from ``a`` that may not take the bond itself; from ``b`` the
    way back takes the first atom of each level that is bonded to the one before.
    Neighbours of a level stand in it, before it or behind it, so only the last two
    are compared.  ``around`` should be a lambda variable, as it is used for every atom.
    """
    first = F.array_distinct(F.filter(F.get(around, a), lambda n: (n != a) & (n != b)))

    def widen(levels: Column, _) -> Column:
        edge = _last(levels)
        found = F.array_except(F.flatten(F.transform(edge, lambda n: F.get(around, n))),
                               F.concat(edge, F.element_at(levels, -2)))
        return F.when((F.size(edge) == 0) | F.array_contains(edge, b), levels).otherwise(F.concat(levels, F.array(found)))

    def back(ring: Column, level: Column) -> Column:
        return F.concat(ring, F.slice(F.filter(level, lambda n: F.array_contains(F.get(around, n), _last(ring))), 1, 1))

    searched = F.aggregate(F.sequence(F.lit(1), F.size(around)), F.array(F.array(a), first), widen)
    return let(searched, lambda levels: F.when((a != b) & F.array_contains(_last(levels), b), F.aggregate(
        F.reverse(F.slice(levels, F.lit(1), F.size(levels) - 1)), F.array(b), back)))


# ---- what a reaction changes ------------------------------------------------------

def _pairs(bonds: Column) -> Column:
    """The pair of map numbers of each bond, without the order."""
    return F.transform(bonds, lambda b: F.shiftright(b, 3))


def _closed_ring(r: Column, formed: Column) -> Column:
    """Map numbers (null if unmapped) of the smallest ring that a formed bond closes; null without one."""
    def ring(around: Column, place: Column, i: Column) -> Column:
        atoms = let(F.get(r["ends"], place), lambda bond: ring_through(around, bond["a"], bond["b"]))
        return let(atoms, lambda found: F.when(found.isNotNull(), F.struct(
            F.size(found).alias("size"), i.alias("place"), F.transform(found, lambda n: F.get(r["new_maps"], n)).alias("maps"))))

    return F.when((r["rings"] > 0) & (F.size(formed) > 0), let(
        r["around"], lambda around: F.array_min(F.transform(formed, lambda place, i: ring(around, place, i)))["maps"]))


def compare_sides(r: Column) -> Column:
    """Bonds between mapped atoms of the product side against reactants and reagents.

    ``r`` is a reaction as ``structure.read_sides`` returns it, with or without the bonds that it keeps.  ``centre`` has the map
    numbers of atoms whose bonds change, ``ring`` those of the smallest new ring.
    A ring breaker, read backwards, closes a ring of 3 to 7 atoms and gains rings.
    Rings of malformed molecules do not count.
    """
    none = F.array().cast("array<bigint>")

    def differences(p: Column) -> Column:
        """Sides are compared as sets, and only what differs is looked at."""
        return F.struct(F.array_except(p["new"], p["old"]).alias("made"), F.array_except(p["old"], p["new"]).alias("lost"),
                        F.array_except(r["new"], r["old"]).alias("other"),
                        (F.size(F.array_distinct(p["old"])) == F.size(F.array_distinct(r["old"]))).alias("one_order"),
                        p["old"].alias("old"), p["new"].alias("new"))

    def moved(d: Column) -> Column:
        def changed(b: Column) -> Column:
            # Only where a pair has two orders can a bond differ from one and equal another.
            return (~d["one_order"] | F.array_contains(d["other"], b)) & F.exists(
                r["old"], lambda o: (o != b) & (F.shiftright(o, 3) == F.shiftright(b, 3)))

        places = F.transform(d["new"], lambda pair, i: F.when(F.array_contains(d["made"], pair), i))
        return F.struct(
            F.when(F.size(d["made"]) > 0, F.array_compact(places)).otherwise(F.array().cast("array<int>")).alias("formed"),
            d["made"].alias("made"), d["lost"].alias("lost"),
            F.when(F.size(d["lost"]) > 0, F.size(F.filter(d["old"], lambda pair: F.array_contains(d["lost"], pair)))
                   ).otherwise(0).alias("n_broken"),
            F.when(~d["one_order"] | (F.size(d["other"]) > 0), F.filter(r["new"], changed)).otherwise(none).alias("changed"),
            F.filter(r["loose"], lambda n: F.array_contains(r["new_maps"], n)).alias("cut"))

    def summary(d: Column) -> Column:
        counts = [F.size(d["formed"]), d["n_broken"] + F.size(d["cut"]), F.size(d["changed"])]
        pairs = F.concat(d["made"], d["lost"], _pairs(d["changed"]))
        ends = F.concat(F.transform(pairs, lambda p: F.shiftright(p, 30)), F.transform(pairs, lambda p: p.bitwiseAND((1 << 30) - 1)))
        return F.struct(
            *[n.alias(name) for n, name in zip(counts, ("n_formed", "n_broken", "n_changed"))],
            sum(counts[1:], counts[0]).alias("n_dynamic"),
            r["maps_unique"].alias("maps_unique"), r["malformed"].alias("malformed"), F.sort_array(F.array_distinct(F.concat(ends, d["cut"]))).alias("centre"),
            _closed_ring(r, d["formed"]).alias("ring"), (r["rings"] - r["old_rings"]).alias("ring_change"))

    def with_ring_flags(c: Column) -> Column:
        size = F.when(c["ring"].isNotNull(), F.size(c["ring"]))
        breaker = F.coalesce(size.between(3, 7), F.lit(False)) & (c["ring_change"] >= 1)
        return c.withField("ring_made_size", size).withField("ring_breaker", breaker)

    pairs = F.struct(_pairs(r["old"]).alias("old"), _pairs(r["new"]).alias("new"))
    return let(let(let(let(pairs, differences), moved), summary), with_ring_flags)


def reaction_changes(rxn) -> Column:
    """Everything that a reaction text tells of bonds and rings, as one struct (see :func:`compare_sides`)."""
    return let(_reader(partial(ST.read_sides, kept=False))(_c(rxn)), compare_sides)


# ---- chirality ----------------------------------------------------------------------

def _even_order(one: Column, other: Column) -> Column:
    """Whether an even number of swaps turns one order into the other.

    One neighbour may differ: it stands where the one it replaces stood.  Null
    when more differ or some are alike, as the orders then cannot be compared.
    """
    def known(x: Column, there: Column) -> Column:
        return F.coalesce(F.array_contains(there, x), F.lit(False))

    def compare(left: Column) -> Column:
        places = F.transform(other, lambda x: F.when(known(x, one), F.array_position(one, x))
                             .otherwise(F.coalesce(F.get(left, F.lit(0)), F.lit(-1))))
        swaps = let(places, lambda p: F.when(_all_different(p), _total(F.transform(
            p, lambda x, i: F.size(F.filter(F.slice(p, i + 2, F.size(p)), lambda y: y < x))))))
        return F.when((F.size(one) == F.size(other)) & (F.size(left) <= 1), swaps % 2 == 0)

    left = F.array_compact(F.transform(one, lambda x, i: F.when(~known(x, other), (i + 1).cast("long"))))
    return let(left, compare)


def _with_hydrogen(near: Column, leads: Column, hydrogen: int) -> Column:
    """Three neighbours stand with a hydrogen or lone pair, which follows the atom before the centre, if the centre does not lead."""
    return F.when(F.size(near) == 3, F.array_insert(near, F.when(leads, 1).otherwise(2), F.lit(hydrogen).cast("long"))).otherwise(near)


def _compare_centres(r: Column) -> Column:
    """Map numbers of stereocentres that a reaction creates, removes or inverts; ``r`` is from ``structure.read_stereo``."""
    def near(centre: Column) -> Column:
        return _with_hydrogen(centre["near"], centre["leads"], ST.HYDROGEN)

    def kind(now: Column) -> Column:
        def compare(was: Column) -> Column:
            even = let(near(was), lambda one: let(near(now), lambda other: _even_order(one, other)))
            return (F.when(was.isNull() | ((was["mark"] == "") & (now["mark"] == "")), F.lit(None).cast("string"))
                    .when(was["mark"] == "", "created").when(now["mark"] == "", "removed")
                    .when(even != (was["mark"] == now["mark"]), "inverted"))

        return let(F.get(r["old_centres"], now["before"]), compare)

    kinds = F.transform(r["new_centres"], lambda now: F.struct(now["map"].alias("map"), kind(now).alias("kind")))
    return F.filter(kinds, lambda k: k["kind"].isNotNull())


def stereo_flags(rxn) -> Column:
    """How many stereocentres change, and whether some are created, removed or outside the reaction centre."""
    def flags(r: Column) -> Column:
        def describe(found: Column) -> Column:
            moved = F.filter(found, lambda k: k["kind"] != "removed")["map"]
            outside = F.size(F.array_except(moved, compare_sides(r)["centre"])) > 0
            return F.struct(
                F.size(found).alias("stereo_centre_changes"),
                F.array_contains(found["kind"], "created").alias("stereo_centre_created"),
                F.array_contains(found["kind"], "removed").alias("stereo_centre_removed"),
                F.when(F.size(moved) > 0, outside).otherwise(False).alias("stereo_centre_outside"))
        return let(_compare_centres(r), describe)

    none = F.struct(F.lit(0).alias("stereo_centre_changes"), *[F.lit(False).alias(f"stereo_centre_{name}")
                                                             for name in ("created", "removed", "outside")])
    marked = F.when(_c(rxn).contains("@"), _c(rxn))  # only these are read
    return F.when(marked.isNotNull(), let(_reader(ST.read_stereo)(marked), flags)).otherwise(none)


# ---- identity of atoms and molecules --------------------------------------------------

def _widen(ids: Column, m: Column) -> Column:
    """Each atom's hash joined with those of its neighbours, whatever their order.
    ``ids`` should be a lambda variable, as it is used for every atom."""
    return F.transform(m["around"], lambda near, i: F.xxhash64(F.get(ids, i), F.sort_array(F.zip_with(
        near, F.get(m["orders"], i), lambda n, order: F.xxhash64(order, F.get(ids, n))))))


def _own_hashes(m: Column, more) -> Column:
    """Hashes of the atoms without chirality, each joined with ``more(atom number)``."""
    return F.transform(m["atoms"], lambda atom, i: F.xxhash64(F.replace(atom, F.lit("@"), F.lit("")), more(i)))


def environments(field, radius: int = 2) -> Column:
    """Distinct hashes of the surroundings of every atom of a reaction field, up to ``radius`` bonds."""
    def hashes(m: Column) -> Column:
        start = F.array(_own_hashes(m, lambda i: F.size(F.get(m["around"], i))))
        grown = F.aggregate(F.sequence(F.lit(1), F.lit(radius)), start, lambda rounds, _: F.concat(
            rounds, F.array(let(_last(rounds), lambda ids: _widen(ids, m))))) if radius else start
        return F.sort_array(F.array_distinct(F.flatten(grown)))

    return let(_reader(ST.read_environments)(_c(field)), hashes)


def molecule_key(mol) -> Column:
    """A key of 16 hex digits that does not depend on atom order or map numbers.

    Atoms start from the sizes of the rings through their bonds, and surroundings
    grow until they tell no more atoms apart.  Chirality counts where all
    neighbours differ.
    """
    def refine(m: Column) -> Column:
        ids = _own_hashes(m, lambda i: F.sort_array(F.get(m["ring_sizes"], i)))
        start = F.struct(ids.alias("ids"), F.lit(0).alias("told"), F.lit(True).alias("more"))

        def grow(s: Column, _) -> Column:
            wider = let(F.size(F.array_distinct(s["ids"])), lambda count: F.when(count > s["told"], F.struct(
                let(s["ids"], lambda found: _widen(found, m)).alias("ids"), count.alias("told"), F.lit(True).alias("more")
            )).otherwise(s.withField("more", F.lit(False))))
            return F.when(s["more"], wider).otherwise(s)

        return F.aggregate(F.sequence(F.lit(0), F.size(m["atoms"])), start, grow)["ids"]

    def turn(m: Column, ids: Column, atom: Column, i: Column) -> Column:
        near = _with_hydrogen(F.transform(F.get(m["around"], i), lambda n: F.get(ids, n)), i == 0, 0)
        clockwise = let(near, lambda n: _even_order(n, F.sort_array(n))) == (atom_chirality(atom) == "@")
        return F.when(atom.contains("@"), F.coalesce(F.when(clockwise, 1).otherwise(F.when(~clockwise, 2)), F.lit(0))
                      ).otherwise(0)

    def turned(m: Column, ids: Column) -> Column:
        turns = F.transform(m["atoms"], lambda atom, i: turn(m, ids, atom, i))
        marked = let(turns, lambda t: F.when(F.exists(t, lambda x: x > 0), F.zip_with(ids, t, lambda own, x: F.xxhash64(own, x))))
        return let(marked, lambda ids2: F.when(ids2.isNotNull(), let(
            _widen(ids2, m), lambda wider: _widen(wider, m))).otherwise(ids))

    def key(m: Column) -> Column:
        ids = let(refine(m), lambda found: turned(m, found))
        return F.lower(F.lpad(F.hex(F.xxhash64(F.size(m["bonds"]), F.sort_array(ids))), 16, "0"))

    return let(F.get(_reader(ST.read_with_rings)(_c(mol)), F.lit(0)), key)


# ---- reaction centres -------------------------------------------------------------------

def _signature(molecules: Column, seeds: Column, radius: int, hetero: bool) -> Column:
    """Atoms within ``radius`` bonds of the seeds (with ``hetero``, also atoms other
    than carbon and hydrogen bonded to them) and the bonds between them, sorted."""
    def wider(m: Column, region: Column) -> Column:
        return F.flatten(F.transform(region, lambda i: F.get(m["around"], i)))

    def region(m: Column) -> Column:
        found = F.array_compact(F.transform(m["maps"], lambda n, i: F.when(F.array_contains(seeds, n), i)))
        for _ in range(radius):
            found = let(found, lambda r: F.array_union(r, wider(m, r)))
        if hetero:
            found = let(found, lambda r: F.array_union(r, F.filter(
                wider(m, r), lambda n: ~F.get(m["atoms"], n).rlike(CARBON_OR_HYDROGEN))))
        return found

    def text(m: Column, found: Column) -> Column:
        def bonds(i: Column) -> Column:
            inside = F.filter(F.get(m["bonds"], i), lambda b: F.array_contains(found, b["b"]))
            return F.transform(inside, lambda b: F.concat_ws(
                "~", F.sort_array(F.array(F.get(m["atoms"], i), F.get(m["atoms"], b["b"]))), b["order"]))

        atoms = F.transform(found, lambda i: F.get(m["atoms"], i))
        return F.when(F.size(found) > 0, F.concat(
            F.array_join(F.sort_array(atoms), ","), F.lit("|"),
            F.array_join(F.sort_array(F.flatten(F.transform(found, bonds))), ",")))

    parts = F.transform(molecules, lambda m: let(region(m), lambda found: text(m, found)))
    return F.array_join(F.sort_array(F.array_compact(parts)), ".")


def centre_signature(rxn, radius: int = 1) -> Column:
    """``struct<template, error>``: the atoms around a reaction's changed bonds, product side first."""
    def describe(r: Column, c: Column) -> Column:
        def sides(seeds: Column, radius: int, hetero: bool) -> Column:
            return let(seeds, lambda s: F.concat_ws(">>", *[_signature(r[side], s, radius, hetero) for side in ("products", "inputs")]))

        error = (F.when(c["malformed"], "malformed molecule").when(~c["maps_unique"], "repeated map numbers")
                 .when(F.size(c["centre"]) == 0, "no changed bond"))
        template = F.when(c["ring_breaker"], sides(F.array_union(c["centre"], F.array_compact(c["ring"])), 0, True)
                          ).otherwise(sides(c["centre"], radius, False))
        return F.struct(F.when(error.isNull(), template).alias("template"), error.alias("error"))

    return let(_reader(ST.read_reactions)(_c(rxn)), lambda r: let(compare_sides(r), lambda c: describe(r, c)))


def atom_is_aromatic(tok: Column) -> Column:
    """Aromatic atoms are written in small letters (bare or inside brackets)."""
    return tok.between("a", "z") | (tok.startswith("[") & tok.rlike(r"^\[[0-9]*[a-z]"))


def atom_map_number(tok: Column) -> Column:
    """Map number of an atom token, null when it has none."""
    return F.nullif(F.regexp_extract(tok, r":([0-9]+)\]$", 1), F.lit("")).cast("int")


def atom_charge(tok: Column) -> Column:
    """Signed charge of a bracket atom ('+' alone 1, '++' 2, '-3' -3); 0 otherwise."""
    body = F.regexp_extract(tok, r"^\[[^:\]]*?([+-]+[0-9]*)", 1)
    signs = F.regexp_extract(body, r"^([+-]+)", 1)
    digits = F.regexp_extract(body, r"([0-9]+)$", 1)
    magnitude = F.when(digits != F.lit(""), digits.cast("int")).otherwise(F.length(signs))
    value = F.when(signs.startswith("-"), -magnitude).otherwise(magnitude)
    signed = tok.contains("+") | tok.contains("-")  # few atoms are, and only these need the patterns
    return F.when(signed & tok.startswith("[") & (body != F.lit("")), value).otherwise(F.lit(0))


def atom_hydrogens(tok: Column) -> Column:
    """Explicit hydrogen count of a bracket atom ('H' alone 1, none 0); null for bare atoms.

    The element itself is skipped first, so the hydrogen atom ``[2H]`` has no
    attached hydrogens and ``[Hg]`` is mercury.
    """
    rest = F.regexp_extract(tok, r"^\[[0-9]*(?:[A-Z][a-z]?|[a-z]|\*)(?:@@|@)?(H[0-9]*)?", 1)
    # The outer conditions all ask for the rest, so Spark works it out once.
    return F.when(rest == F.lit(""), F.when(tok.startswith("["), F.lit(0))).when(rest == F.lit("H"), F.lit(1)) \
        .otherwise(F.substring(rest, 2, 10).cast("int"))


def atom_chirality(tok: Column) -> Column:
    """'@' or '@@' inside a bracket atom, else null."""
    mark = F.when(tok.contains("@"), F.regexp_extract(tok, r"^\[[^\]]*?(@@|@)", 1))
    return F.nullif(mark, F.lit(""))
