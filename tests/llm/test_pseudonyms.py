from __future__ import annotations

import re

import pytest
from corpus import SCHEMA, documents

from plantilla.llm.pseudonyms import iban_check, luhn, permuted, pseudonymised, without_personal_data

KEY = b"a key made up for the test"

# Made-up values of every format, none of them anyone's.
VALUES = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}",
    "GB82 WEST 1234 5698 7654 32": r"GB\d{2} [A-Z]{4} \d{4} \d{4} \d{4} \d{2}",
    "97.51.17.173": r"\d{1,3}(\.\d{1,3}){3}",
    "1987-02-28": r"(19|20)\d\d-[01]\d-[0-3]\d",
    "31/12/1999": r"[0-3]\d/[01]\d/(19|20)\d\d",
    "12/25/1990": r"[01]\d/(1[3-9]|[23]\d)/(19|20)\d\d",
    "3/4/1990": r"[1-9]/[1-9]/(19|20)\d\d",
    "3.14.1990": r"[1-9]\.(1[3-9]|[23]\d)\.(19|20)\d\d",
    "12/25/90": r"[01]\d/(1[3-9]|[23]\d)/\d\d",
    "02.29.2000": r"[01]\d\.(1[3-9]|[23]\d)\.(19|20)\d\d",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "555-123-4567": r"\d{3}-\d{3}-\d{4}",
    "078-05-1120": r"\d{3}-\d{2}-\d{4}",
    "jo.34@mail7.example.com": r"[a-z]{2}\.\d\d@mail7\.example\.com",
    'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"': r'token = "[0-9a-f]{40}"',
}


@pytest.mark.parametrize("value", VALUES)
def test_value_keeps_its_format_and_its_links(value):
    found = pseudonymised(f"a {value}, b", KEY)
    other = found[2:-3]
    assert found == f"a {other}, b" and other != value
    assert re.fullmatch(VALUES[value], other)
    assert pseudonymised(f"é\n{value}###", KEY) == f"é\n{other}###"
    assert pseudonymised(value, b"another key") != other


def test_check_digits_stay_valid():
    digits = pseudonymised("4111 1111 1111 1111", KEY).replace(" ", "")
    assert luhn(digits[:-1]) == int(digits[-1])
    account = pseudonymised("GB82 WEST 1234 5698 7654 32", KEY).replace(" ", "")
    assert iban_check("GB", account[4:]) == int(account[2:4])


# Made-up accounts, as printed in examples of the format.
@pytest.mark.parametrize("account", ["AT61 1904 3002 3457 3201", "ES9121000418450200051332", "BE68 5390 0754 7034", "NO93 8601 1117 947"])
@pytest.mark.parametrize("after", ["", " Betrag", " EUR 20", " BIC ABCDEF12", " 2024 A", "EUR"])
def test_iban_ends_where_its_country_says(account, after):
    other = pseudonymised(account, KEY)
    assert other != account and pseudonymised(f"an {account}{after}", KEY) == f"an {other}{after}"


def test_value_behind_a_supposed_iban_is_found():
    card = "4111 1111 1111 1111"
    for before in ("AT61 1904 3002 3457 3201", "AB12"):
        assert pseudonymised(f"{before} {card}", KEY) == f"{pseudonymised(before, KEY)} {pseudonymised(card, KEY)}"


@pytest.mark.parametrize("size", [1, 2, 10, 365, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(permuted(i, size, KEY, "x") for i in range(size)) == list(range(size))


# Made-up names in several scripts, one with a separate accent and one with vowel signs.
@pytest.mark.parametrize("name", ["иван.петров", "γιώργος", "王小明", "josé.núñez7", "jose\u0301", "रामकुमार", "李" * 200])
def test_email_names_of_all_scripts(name):
    found = pseudonymised(f"an {name}@mail.example, b", KEY)
    assert found.startswith("an ") and found.endswith("@mail.example, b")
    other = found[3:-16]
    assert len(other) == len(name) and [c.isalnum() for c in other] == [c.isalnum() for c in name]
    same = sum(a == b for a, b in zip(name, other, strict=True) if a.isalnum())
    assert same <= len(name) / 3
    assert pseudonymised(f"{name}@mail.example", KEY) == f"{other}@mail.example"


def test_dates_never_share_a_pseudonym():
    dates = [f"{a:02}/{b:02}/1990" for a in range(1, 29) for b in range(1, 29) if min(a, b) <= 12]
    found = {pseudonymised(date, KEY) for date in dates}
    assert len(found) == len(dates)


def test_short_dates_never_share_a_pseudonym():
    dates = [f"{d}/{m}/{y:02}" for d in range(1, 29) for m in range(1, 13) for y in (0, 29, 30, 99)]
    assert len({pseudonymised(date, KEY) for date in dates}) == len(dates)


# Made-up numbers that fail the check digit of cards: a long number, a time stamp and a book number.
@pytest.mark.parametrize("number", ["9807915762804490", "1700000000000", "978-3-16-148410-0", "4111 1111 1111 1112"])
def test_numbers_without_a_valid_check_digit_stay(number):
    assert pseudonymised(f"no. {number}", KEY) == f"no. {number}"


def test_other_texts_stay_as_they_are():
    for text in ("", "version 3.", "release 3.11.12", "CC BY-NC 4.0.", "300.1.1.1", "2023-02-30", "02/30/2023", "13/13/2023", "in 2024, 12 of 345", "a @ b", "1.2.3.4.5"):
        assert pseudonymised(text, KEY) == text


def test_very_long_values():
    long = "password: " + "Ab1-" * 50_000 + " " + "9" * 100_000 + " " + "a" * 100_000 + "@c.example"
    found = pseudonymised(long, KEY)
    assert len(found) == len(long) and "Ab1-Ab1" not in found and "aaaaaaaa" not in found


def test_every_row_is_returned(spark):
    texts = ["mail ab@c.example", None, "", "clean", "x 97.51.17.173 " * 20_000]
    found = {r["doc_id"]: (r["text"], r["changed"]) for r in without_personal_data(documents(spark, texts), KEY).collect()}
    assert [found[i][1] for i in range(1, 6)] == [True, False, False, False, True]
    assert found[2][0] is None and found[3][0] == "" and "97.51" not in found[5][0]
    assert without_personal_data(spark.createDataFrame([], SCHEMA), KEY).count() == 0
