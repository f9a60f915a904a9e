"""Plain-Python reading of SMILES text, written independently of the Spark
expressions, used as the brute-force reference for the graph operators."""

from __future__ import annotations

import re
from collections import deque

TOKEN = re.compile(r"\[[^\]]*\]|Cl|Br|[BCNOPSFIbcnops*]|%[0-9]{2}|[0-9]|[()=#:/\\$~-]")
ATOM = re.compile(r"\[[^\]]*\]|Cl|Br|[BCNOPSFIbcnops*]")
MAP = re.compile(r":([0-9]+)\]$")


def molecules(field: str) -> list[str]:
    return [m for m in field.split(".") if m]


def fields(rsmi: str):
    parts = rsmi.split(">")
    reactants = parts[0]
    products = parts[-1]
    reagents = ">".join(parts[1:-1]) if len(parts) >= 3 else ""
    return reactants, reagents, products


def parse(mol: str):
    """Atoms, bonds ``(a, b, order)`` with a < b, and the malformed flag."""
    atoms, bonds = [], []
    stack, prev, sym, opened, bad = [], -1, "", {}, False
    for tok in TOKEN.findall(mol):
        if ATOM.fullmatch(tok):
            idx = len(atoms)
            atoms.append(tok)
            if prev >= 0:
                bonds.append((prev, idx, sym))
            prev, sym = idx, ""
        elif tok == "(":
            if prev < 0:
                bad = True
            stack.append(prev)
        elif tok == ")":
            if not stack:
                bad = True
            else:
                prev = stack.pop()
        elif tok[0] in "%0123456789":
            if prev < 0:
                bad = True
            elif tok in opened:
                atom, osym = opened.pop(tok)
                bonds.append((min(atom, prev), max(atom, prev), sym or osym))
            else:
                opened[tok] = (prev, sym)
            sym = ""
        else:
            sym = tok
    malformed = bad or bool(stack) or bool(opened)
    arom = [bool(re.match(r"^(\[[0-9]*[a-z]|[a-z])", a)) for a in atoms]
    named = {"=": "double", "#": "triple", "$": "quadruple", ":": "aromatic"}
    out = []
    for a, b, s in bonds:
        if s == "":
            order = "aromatic" if arom[a] and arom[b] else "single"
        else:
            order = named.get(s, "single")
        out.append((a, b, order))
    return atoms, ([] if malformed else out), malformed


def map_no(atom: str):
    m = MAP.search(atom)
    return int(m.group(1)) if m else None


def keyed(mol_list):
    """(key, ma, mb, order) for every bond of the molecules; key None unless both mapped."""
    res = []
    for mol in mol_list:
        atoms, bonds, _ = parse(mol)
        for a, b, order in bonds:
            ma, mb = map_no(atoms[a]), map_no(atoms[b])
            key = (min(ma, mb), max(ma, mb)) if ma is not None and mb is not None else None
            res.append((key, ma, mb, order))
    return res


def all_maps(mol_list):
    return [m for mol in mol_list for m in (map_no(a) for a in parse(mol)[0]) if m is not None]


def bond_changes(rsmi: str):
    r, g, p = fields(rsmi)
    inputs = molecules(r) + molecules(g)
    rb, pb = keyed(inputs), keyed(molecules(p))
    rk = {k for k, *_ in rb if k is not None}
    pk = {k for k, *_ in pb if k is not None}
    pm = set(all_maps(molecules(p)))
    formed = sum(1 for k, *_ in pb if k is not None and k not in rk)
    broken = sum(1 for k, *_ in rb if k is not None and k not in pk)
    broken += sum(1 for k, ma, mb, _ in rb if (ma is not None and mb is None and ma in pm)
                  or (mb is not None and ma is None and mb in pm))
    changed = sum(1 for k, _a, _b, o in pb if k is not None and any(x == k and xo != o for x, _c, _d, xo in rb))
    rm, pmaps = all_maps(inputs), all_maps(molecules(p))
    unique = len(rm) == len(set(rm)) and len(pmaps) == len(set(pmaps))
    return formed, broken, changed, formed + broken + changed, unique


def ring_pairs(mol: str) -> int:
    text = re.sub(r"\[[^\]]*\]", "A", mol)
    labels = re.findall(r"%[0-9]{2}|[0-9]", text)
    return sum(labels.count(lab) // 2 for lab in set(labels))


def ring_counts(rsmi: str):
    r, _g, p = fields(rsmi)
    react = [ring_pairs(m) for m in molecules(r)]
    prod = [ring_pairs(m) for m in molecules(p)]
    return max(react + prod, default=0), sum(prod) - sum(react)


def _distance(bonds, src, dst):
    adj = {}
    for a, b, _o in bonds:
        if {a, b} == {src, dst}:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    seen, queue = {src: 0}, deque([src])
    while queue:
        v = queue.popleft()
        for w in adj.get(v, ()):
            if w not in seen:
                seen[w] = seen[v] + 1
                if w == dst:
                    return seen[w]
                queue.append(w)
    return None


def new_ring_size(rsmi: str):
    r, g, p = fields(rsmi)
    rk = {k for k, *_ in keyed(molecules(r) + molecules(g)) if k is not None}
    sizes = []
    for mol in molecules(p):
        atoms, bonds, _ = parse(mol)
        for a, b, _o in bonds:
            ma, mb = map_no(atoms[a]), map_no(atoms[b])
            if ma is None or mb is None or (min(ma, mb), max(ma, mb)) in rk:
                continue
            d = _distance(bonds, a, b)
            if d is not None:
                sizes.append(d + 1)
    return min(sizes) if sizes else None
