"""Identity reports: shared e-mails and look-alike people, checked against brute force."""

from __future__ import annotations

import unicodedata

from helpers import D, T1, T2, employee, write_sources
from plantilla.plans import workforce


def _norm(s):
    s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
    return " ".join(s.lower().split())


def _people():
    # made-up people: three spellings of one person, a namesake born another day,
    # a pair differing only in blanks, a missing birth date and a later correction
    return [
        employee("E1", T1, first="José", last="Núñez Gil", birth=D(1980, 2, 3), email="a@x.example"),
        employee("E2", T1, first="jose", last="NUNEZ  gil", birth=D(1980, 2, 3), email=" A@X.example "),
        employee("E3", T1, first=" JOSÉ ", last="Nuñez Gil", birth=D(1980, 2, 3), email="a@x.EXAMPLE"),
        employee("E4", T1, first="José", last="Núñez Gil", birth=D(1981, 2, 3), email=None),
        employee("E5", T1, first="Ana  María", last="Ruiz", birth=D(1990, 1, 1), email="b@x.example"),
        employee("E6", T1, first="Ana María", last="Ruiz", birth=D(1990, 1, 1), email="b@x.example"),
        employee("E7", T1, first="Ana María", last="Ruiz", birth=None, email="c@x.example"),
        employee("E8", T1, first="Luis", last="Mora", birth=D(1990, 1, 1), email="c@x.example"),
        employee("E8", T2, first="Ana Maria", last="Ruiz", birth=D(1990, 1, 1), email="d@x.example"),
    ]


def _current(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[-1] > latest[r[0]][-1]:
            latest[r[0]] = r
    return list(latest.values())


def test_duplicate_person_groups_match_brute_force(spark):
    rows = _people()
    base = write_sources(spark, {"employees": rows})
    groups: dict[tuple, list[str]] = {}
    for r in _current(rows):
        if r[3] is not None:
            groups.setdefault((r[3], _norm(r[1]), _norm(r[2])), []).append(r[0])
    expected = {(min(ids), i, key[0], len(ids)) for key, ids in groups.items() if len(ids) > 1 for i in ids}
    assert len(expected) == 6
    assert {tuple(r) for r in workforce.duplicate_person_groups(spark, base).collect()} == expected


def test_shared_email_holders_match_brute_force(spark):
    rows = _people()
    base = write_sources(spark, {"employees": rows})
    groups: dict[str, list[str]] = {}
    for r in _current(rows):
        if r[6] is not None:
            groups.setdefault(r[6].strip().lower(), []).append(r[0])
    expected = {(email, i, len(ids)) for email, ids in groups.items() if len(ids) > 1 for i in ids}
    assert {tuple(r) for r in workforce.shared_email_holders(spark, base).collect()} == expected
