"""Tests for spaced-seed decontamination, checked against a brute-force sliding-window search."""

from random import Random

import pytest

from daybook.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from daybook.operators import lookup
from tests.llm.texts import generate_text, replace_words
from tests.support import values

ITEM_SCHEMA = "item_id long, text string"


def overlaps(doc: str, item: str) -> bool:
    doc, item = doc.split(), item.split()
    width, max_mismatches = (
        (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 8))
    )
    return any(
        sum(
            a != b
            for a, b in zip(
                doc[doc_start : doc_start + width],
                item[item_start : item_start + width],
            )
        )
        <= max_mismatches
        for doc_start in range(len(doc) - width + 1)
        for item_start in range(len(item) - width + 1)
    )


@pytest.mark.parametrize("broadcast_keys", [1_000_000, 0], ids=["broadcast", "bloom"])
def test_overlaps_match_brute_force(table, monkeypatch, broadcast_keys):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng = Random(3)
    items = [generate_text(rng, length) for length in (7, 8, 12, 13, 14, 20, 40)]
    docs = []
    for _ in range(400):
        start = rng.choice([0, 0, 1, 5])
        quoted = rng.choice(items).split()[start : start + rng.randint(11, 18)]
        edit_positions = rng.sample(
            range(len(quoted)), min(len(quoted), rng.choice([0, 1, 2, 2, 3]))
        )
        prefix, suffix = (generate_text(rng, rng.choice([0, 1, 9])) for _ in range(2))
        docs.append(
            f"{prefix} {replace_words(rng, ' '.join(quoted), edit_positions)} {suffix}"
        )

    overlaps_df = find_overlaps(
        table(enumerate(docs)), table(enumerate(items), ITEM_SCHEMA)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if overlaps(doc, item)
    ]
    assert values(overlaps_df, "doc_id", "item_id") == expected
    assert 80 < len(expected) < 320


def test_short_items_match_in_full_allowing_one_mismatch_from_eight_words(table):
    rng, docs, expected = Random(8), [], []
    items = {length: generate_text(rng, length) for length in range(1, 13)}
    for length, item in items.items():
        for edit_positions in [
            [],
            *([position] for position in range(length)),
            [0, length - 1],
        ]:
            for padding in (0, 3):
                if len(edit_positions) <= (length >= 8):
                    expected.append((len(docs), length, padding, length))
                quoted = replace_words(rng, item, edit_positions)
                docs.append(
                    f"{generate_text(rng, padding)} {quoted} {generate_text(rng, padding)}"
                )
    assert (
        values(find_overlaps(table(enumerate(docs)), table(items.items(), ITEM_SCHEMA)))
        == expected
    )


def test_locates_overlap_at_end_of_long_text(table):
    rng = Random(4)
    item = generate_text(rng, 30)
    quoted = replace_words(rng, item, [10, 20]).upper().replace(" ", ",\n")
    docs_df = table([(1, f"{generate_text(rng, 150_000)} {quoted}")])
    items_df = table([(9, item), (7, item)], ITEM_SCHEMA)
    assert values(find_overlaps(docs_df, items_df)) == [(1, 7, 150_000, 30)]


def test_handles_edge_case_rows_and_frequently_quoted_item(table):
    item = generate_text(Random(5), 20)
    edge_case_rows = [
        (-1, None, 0),
        (-2, "", 0),
        (-3, "clean", None),
        (None, item, 0),
        (0, item, 0),
    ]
    docs_df = table(
        edge_case_rows + [(n, item, 0) for n in range(700)],
        "doc_id long, text string, words long",
    )
    items_df = table(
        [(1, item), (1, item), (2, None), (None, "clean"), (3, "")], ITEM_SCHEMA
    )

    flags = values(flag_contaminated(docs_df, items_df))
    assert flags[:4] == [(doc_id, False, 0, 0) for doc_id in (None, -3, -2, -1)]
    assert flags[4:] == [(doc_id, True, 1, 20) for doc_id in [0, *range(700)]]
    assert set(values(drop_contaminated(docs_df, items_df))) == set(edge_case_rows[:4])


def test_empty_tables(table):
    text = generate_text(Random(6), 20)
    assert values(flag_contaminated(table([]), table([(1, text)], ITEM_SCHEMA))) == []
    assert values(flag_contaminated(table([(1, text)]), table([], ITEM_SCHEMA))) == [
        (1, False, 0, 0)
    ]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="can miss"):
        OverlapRule(masks=("1111111",))
    with pytest.raises(ValueError, match="shortest item"):
        OverlapRule(min_item_words=6)
