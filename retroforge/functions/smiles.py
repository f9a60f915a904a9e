"""Column expressions over reaction and molecule text.

Everything here is a native Spark expression (string, regex, array and
higher-order functions), so it runs inside whole-stage code generation with
no Python workers and no shuffle.  A reaction text reads
``reactants>reagents>products``; molecules within a field are separated by
``.``; atoms are either bracket tokens such as ``[CH3:1]`` or bare organic
symbols.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bare (unbracketed) atom symbols of the organic subset, aromatic forms in
# small letters, plus the wildcard atom.
BARE_ATOMS = ["Cl", "Br", "B", "C", "N", "O", "P", "S", "F", "I", "b", "c", "n", "o", "p", "s", "*"]

# One atom token: a bracket atom, or a bare symbol (two-letter halogens first).
ATOM_PATTERN = r"(\[[^\]]*\]|Cl|Br|[BCNOPSFIbcnops*])"
# Same, without the wildcard.
HEAVY_ATOM_PATTERN = r"(\[[^\]]*\]|Cl|Br|[BCNOPSFIbcnops])"
# A map number: digits after ':' closing a bracket atom.
MAP_NUMBER_PATTERN = r":([0-9]+)\]"
# A hydrogen atom in brackets.
HYDROGEN_PATTERN = r"\[[0-9]*(?:H(?![a-z])|h)[^\]]*\]"
# A mass number: digits right after '[' plus the element symbol that follows.
ISOTOPE_PATTERN = r"\[([0-9]+[A-Z][a-z]?)"

UNRECOGNIZED = "0.0 Unrecognized"

# Stands for text that a later replacement puts in.
PLACEHOLDER = "\u0001"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression used inside a lambda would otherwise be computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def count_char(col, ch: str) -> Column:
    """Number of occurrences of a single character."""
    c = _c(col)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def reactant_field(rxn) -> Column:
    """Text before the first '>' (the whole text when there is none)."""
    return F.substring_index(_c(rxn), ">", 1)


def product_field(rxn) -> Column:
    """Text after the last '>' (the whole text when there is none)."""
    return F.substring_index(_c(rxn), ">", -1)


def reagent_field(rxn) -> Column:
    """Text between the first and the last '>'; empty with fewer than two."""
    return F.coalesce(F.regexp_extract(_c(rxn), r"(?s)^[^>]*>(.*)>[^>]*$", 1), F.lit(""))


def molecules(field) -> Column:
    """Split a field at '.', dropping empty pieces, keeping order and repeats."""
    return F.array_remove(F.split(_c(field), r"\."), "")


def join_molecules(field) -> Column:
    """A field's molecules without map numbers, joined by '.'; '' when there are none."""
    return F.array_join(molecules(unmap(field)), ".")


def unmap(col) -> Column:
    """Delete atom-map numbers (':digits' right before ']')."""
    return F.regexp_replace(_c(col), r":[0-9]+\]", "]")


def unmap_all(arr) -> Column:
    return F.transform(_c(arr), lambda m: unmap(m))


def is_mapped(col) -> Column:
    """Whether a molecule text carries at least one map number."""
    return _c(col).rlike(r":[0-9]+\]")


def map_numbers(col) -> Column:
    """All map numbers of a text, as strings, in order."""
    return F.regexp_extract_all(_c(col), F.lit(MAP_NUMBER_PATTERN), 1)


def mapped_atoms(numbers: Column) -> Column:
    """Pattern of the atoms with one of these map numbers, given as alternatives; group 1 is what stands before the colon."""
    return F.concat(F.lit(r"(\[[^\]]*):(?:"), numbers, F.lit(r")\]"))


def carry_map_numbers(mapped, other) -> Column:
    """The molecule ``other``, written without map numbers, with those of ``mapped``.

    Atoms correspond in the order written.  Where the texts have different numbers of atoms, or
    a mapped atom stands without brackets in ``other``, the result is ``mapped`` as it is.
    """
    number = F.transform(F.regexp_extract_all(_c(mapped), F.lit(ATOM_PATTERN), 1),
                         lambda t: F.regexp_extract(t, r"(:[0-9]+)\]$", 1))
    atoms = F.regexp_extract_all(_c(other), F.lit(ATOM_PATTERN), 1)
    between = F.split(_c(other), ATOM_PATTERN, -1)
    numbered = F.zip_with(atoms, number, lambda a, n: F.when(n == "", a).otherwise(F.regexp_replace(a, r"\]$", F.concat(n, F.lit("]")))))
    text = F.concat(between[0], F.array_join(F.zip_with(
        numbered, F.slice(between, 2, F.greatest(F.size(between) - 1, F.lit(0))), lambda a, b: F.concat(a, b)), ""))
    fits = (F.size(atoms) == F.size(number)) & ~F.exists(
        F.zip_with(atoms, number, lambda a, n: (n != "") & ~a.startswith("[")), lambda bare: bare)
    return F.when(F.coalesce(fits, F.lit(False)), text).otherwise(_c(mapped))


def sorted_join(arr) -> Column:
    return F.array_join(F.array_sort(_c(arr)), ".")


def reaction_hash(rxn) -> Column:
    """Order- and map-independent identity ``sorted reactants>>sorted products``.

    Reagents are ignored; repeated molecules are kept.
    """
    r = _c(rxn)
    return F.concat(sorted_join(unmap_all(molecules(reactant_field(r)))), F.lit(">>"),
                    sorted_join(unmap_all(molecules(product_field(r)))))


def molecule_set(text) -> Column:
    """Distinct, sorted molecules of a '.'-joined text: a set for comparisons."""
    return F.array_sort(F.array_distinct(molecules(text)))


def true_reactant_set(rxn) -> Column:
    """Unmapped reactant molecules of a reaction as a sorted set."""
    return F.array_sort(F.array_distinct(unmap_all(molecules(reactant_field(rxn)))))


def atom_tokens(col, with_wildcard: bool = True) -> Column:
    pattern = ATOM_PATTERN if with_wildcard else HEAVY_ATOM_PATTERN
    return F.regexp_extract_all(_c(col), F.lit(pattern), 1)


def token_symbol(tok: Column) -> Column:
    """Symbol of one atom token as written, itself a bare atom.

    Bracket atoms: what follows any mass number, one capital plus an optional
    small letter, or one aromatic small letter.
    """
    return F.when(tok.startswith("["),
                  F.regexp_extract(tok, r"^\[[0-9]*([A-Z][a-z]?|[a-z]|\*)", 1)).otherwise(tok)


def token_element(tok: Column) -> Column:
    """Element symbol of one atom token; aromatic symbols are upper-cased."""
    raw = token_symbol(tok)
    return F.when(raw.rlike("^[a-z]"), F.upper(raw)).otherwise(raw)


def elements(col, with_wildcard: bool = False) -> Column:
    """Element of every atom of a text, in order."""
    return F.transform(atom_tokens(col, with_wildcard), token_element)


def _count_atoms_except(col, skipped: str, with_wildcard: bool) -> Column:
    """Atoms of a text without the bracket atoms that match ``skipped``: one character is kept of each other atom."""
    bare = "BCNOPSFIbcnops" + "*" * with_wildcard
    return F.length(F.regexp_replace(_c(col), rf"{skipped}|\[[^\]]*(\])|([{bare}])|[^\[{bare}]+|\[", "$1$2"))


def heavy_atom_count(col) -> Column:
    """Atoms that are not hydrogen; the wildcard does not count."""
    return _count_atoms_except(col, HYDROGEN_PATTERN, with_wildcard=False)


def unmapped_heavy_atoms(col, with_wildcard: bool = True) -> Column:
    """Non-hydrogen atoms without a map number."""
    return _count_atoms_except(col, r"\[[^\]]*:[0-9]+\]|" + HYDROGEN_PATTERN, with_wildcard)


def first_isotope(col) -> Column:
    """Mass number plus element of the first isotope-labelled atom, else null."""
    return F.nullif(F.regexp_extract(_c(col), ISOTOPE_PATTERN, 1), F.lit(""))


def strip_mass_numbers(col) -> Column:
    return F.regexp_replace(_c(col), r"\[[0-9]+", "[")


def strip_space(col) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def clean_source(col) -> Column:
    return F.lower(strip_space(col))


def clean_class(col) -> Column:
    """Trimmed class; null or blank reads as the unrecognized class."""
    t = strip_space(col)
    return F.when(t.isNull() | (t == ""), F.lit(UNRECOGNIZED)).otherwise(t)


def parent_class(cls) -> Column:
    """'1.2.3 Name' becomes '1.2'."""
    first_word = F.substring_index(_c(cls), " ", 1)
    return F.substring_index(first_word, ".", 2)


def year_date(year) -> Column:
    """1 January of the year, null when the year is null or below 1."""
    y = _c(year)
    return F.when(y >= 1, F.make_date(y, F.lit(1), F.lit(1)))


# Non-overlapping centres: a non-'@', one or two '@', then a non-'@'.
STEREO_CENTRE_PATTERN = r"[^@]@{1,2}[^@]"


def stereo_centres(template) -> Column:
    """Product-side stereocentres of a retro template (text before '>>')."""
    prod = F.substring_index(_c(template), ">>", 1)
    return F.regexp_count(prod, F.lit(STEREO_CENTRE_PATTERN))


def flip_stereo(template) -> Column:
    """Mirror image: every '@@' becomes '@' and every other '@' becomes '@@'.

    The double marks go through a placeholder so both swaps happen at once.
    """
    t = _c(template)
    step1 = F.replace(t, F.lit("@@"), F.lit(PLACEHOLDER))
    step2 = F.replace(step1, F.lit("@"), F.lit("@@"))
    return F.replace(step2, F.lit(PLACEHOLDER), F.lit("@"))


def ring_closure_labels(mol) -> Column:
    """Ring-closure labels of a molecule text, outside bracket atoms, in order."""
    no_brackets = F.regexp_replace(_c(mol), r"\[[^\]]*\]", "A")
    return F.regexp_extract_all(no_brackets, F.lit(r"(%[0-9]{2}|[0-9])"), 1)


def ring_count(mol) -> Column:
    """Ring-closure pairs of a molecule: each label opened and closed once counts one."""
    return let(ring_closure_labels(mol), lambda labels: F.aggregate(
        F.array_distinct(labels), F.lit(0),
        lambda acc, lab: acc + F.floor(F.size(F.filter(labels, lambda x: x == lab)) / 2).cast("int")))


def total_rings(field) -> Column:
    return F.aggregate(F.transform(molecules(field), ring_count), F.lit(0), lambda a, x: a + x)


def substring_before_last(col, sep: str) -> Column:
    """Text before the last ``sep`` (a single character); empty when absent."""
    return F.regexp_extract(_c(col), r"(?s)^(.*)" + "\\" + sep + r"[^" + "\\" + sep + r"]*$", 1)
