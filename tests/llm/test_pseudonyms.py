"""Format-preserving replacement: one-to-one, reversible, and blind to everything else."""

import re

import pytest

from daybook.llm.pseudonyms import Permutation, Pseudonyms, check_digit, pseudonymised

KEY = b"made up for this test"

# All values below are made up for this test.
PRIVATE = [
    "call +1 (389) 555-5010 now",
    "call 389.555.5010",
    "card 4041894974608795, 4041-8949-7460-8795",
    "from 152.143.123.131 on 2024-02-29 or 29.02.2024",
    "id 123-45-6789.",
    "write to Ann.b42@mail8.example.com today",
]
PLAIN = [
    "version 3.0.1 of 4.0.",
    "address 300.1.2.3 and 1.2.3.4.5",
    "number 4041894974608796 fails its test",
    "31.02.2024 isn't a day, 666-12-1234 no id",
    "an @ sign, a@b, 12345",
]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_one_to_one_and_reversible(size):
    permute = Permutation(KEY)
    images = [permute("x", v, size) for v in range(size)]
    assert sorted(images) == list(range(size))
    assert [permute("x", v, size, back=True) for v in images] == list(range(size))


@pytest.mark.parametrize("text", PRIVATE)
def test_private_values_change_within_their_format_and_back(text):
    new, counts = Pseudonyms(KEY).replace(text)
    shape = lambda t: re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d+" if "." in t else r"\d", "9", t)))
    assert new != text and shape(new) == shape(text) and sum(counts.values()) >= 1
    assert Pseudonyms(KEY, back=True).replace(new)[0] == text
    assert Pseudonyms(b"another key").replace(text)[0] != new


def test_long_names_and_texts():
    """Made-up mail names up to a million letters long; equal names keep equal replacements."""
    for n in (64, 65, 3_100, 1_000_000):
        text = f"x {'Ab3.' * (n // 4)}{'q' * (n % 4)}@mail.example.com y"
        new, counts = Pseudonyms(KEY).replace(text)
        assert counts["mail"] == 1 and new != text and len(new) == len(text)
        assert Pseudonyms(KEY, back=True).replace(new)[0] == text
        assert Pseudonyms(KEY).replace(text.lower())[0] == new.lower()


@pytest.mark.parametrize("text", PLAIN)
def test_other_text_stays(text):
    assert Pseudonyms(KEY).replace(text) == (text, dict.fromkeys(["address", "date", "social", "phone", "card", "mail"], 0))


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("4111111111111111 123", "4111111111111111"),
        ("4111111111111111 05/27", "4111111111111111"),
        ("12 4111111111111111", "4111111111111111"),
        ("1234 4111 1111 1111 1111", "4111 1111 1111 1111"),
        ("at 2024-01-05T10:00", "2024-01-05"),
        ("on 12/25/2023", "12/25/2023"),
    ],
)
def test_neighbours_do_not_hide_a_value(text, value):
    """Made-up values beside other numbers, in timestamps and with the month first."""
    new, counts = Pseudonyms(KEY).replace(text)
    assert value not in new and sum(counts.values()) == 1
    assert new.replace(new[text.index(value) :][: len(value)], value) == text
    assert Pseudonyms(KEY, back=True).replace(new)[0] == text


def test_equal_values_stay_linked_however_written():
    digits = lambda t: re.sub(r"\D", "", t)[-10:]
    names = Pseudonyms(KEY)
    assert digits(names.replace(PRIVATE[0])[0]) == digits(names.replace(PRIVATE[1])[0])
    one, other = names.replace(PRIVATE[2])[0].removeprefix("card ").split(", ")
    assert other.replace("-", "") == one and check_digit(one[:-1]) == int(one[-1])


def test_table_with_odd_rows(spark):
    texts = [None, "", *PRIVATE, *PLAIN, PRIVATE[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_card int")
    got = {r.doc_id: r for r in pseudonymised(docs, KEY).collect()}
    names = Pseudonyms(KEY)
    assert [got[i].text for i in range(len(texts))] == [t and names.replace(t)[0] for t in texts]
    assert got[0].n_card == 0 and got[4].n_card == 2
    assert pseudonymised(docs.limit(0), KEY).count() == 0
