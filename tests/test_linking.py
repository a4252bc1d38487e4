"""Tests for entity resolution of breed spellings, breed aliases and animal IDs. The misspellings are synthetic."""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from itertools import combinations

from kennelworks.datasets import DATASETS
from kennelworks.plans.breeds.aliases import breed_alias_discovery
from kennelworks.plans.breeds.spellings import breed_spelling_clusters
from kennelworks.plans.stays.visitors import reregistered_animal_groups
from tests.brute_force import components
from tests.comparing import assert_same_rows, statement_rows
from tests.records import intake, outcome, read_rows, write_tables


def is_one_edit_apart(shorter: str, longer: str) -> bool:
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_clusters(data_dir):
    breeds = (
        row["breed"]
        for dataset in DATASETS
        for row in read_rows(data_dir, dataset.raw_table)
    )
    counts = Counter(breed.strip(" ").lower() for breed in breeds if breed is not None)
    candidates = sorted(
        (spelling for spelling in counts if len(spelling) >= 8), key=len
    )
    edges = [pair for pair in combinations(candidates, 2) if is_one_edit_apart(*pair)]
    for cluster in components(edges + [(spelling,) for spelling in counts]):
        canonical = min(cluster, key=lambda spelling: (-counts[spelling], spelling))
        yield from (
            (spelling, counts[spelling], canonical, len(cluster))
            for spelling in cluster
        )


def test_spelling_clusters_match_brute_force(spark, any_tables):
    assert_same_rows(
        breed_spelling_clusters(spark, any_tables), expected_clusters(any_tables)
    )


def test_clusters_link_single_edits_at_any_position_but_not_transpositions(
    spark, tmp_path
):
    note = "brown dog with a long story " * 40 + "end"
    typos = [note + "s", "x" + note[1:], note[:500] + note[501:]]
    breeds = [note, *typos, "dachshund", "dachsuhnd", "bulldog", "bulldogs"]
    write_tables(tmp_path, raw_intakes=[intake(breed=breed) for breed in breeds])
    clusters = breed_spelling_clusters(spark, tmp_path).collect()
    assert_same_rows(clusters, expected_clusters(tmp_path))
    assert sorted(row.cluster_size for row in clusters) == [1] * 4 + [4] * 4


def test_reregistered_groups_match_brute_force(spark, any_tables):
    ids_by_match_key = defaultdict(set)
    for row in statement_rows(
        any_tables,
        "silver_outcomes",
        "animal_id, animal_type, name, color, date_of_birth",
    ):
        if None not in row:
            ids_by_match_key[row[1:]].add(row[0])
    groups = components(ids for ids in ids_by_match_key.values() if len(ids) > 1)
    expected = [
        (animal_id, min(group), len(group)) for group in groups for animal_id in group
    ]
    assert_same_rows(reregistered_animal_groups(spark, any_tables), expected)


def test_alias_discovery_finds_seeded_aliases_without_false_positives(spark, tmp_path):
    common = [
        "Labrador Retriever Mix",
        "Pit Bull",
        "German Shepherd",
        "Fox Terrier",
        "Rat Terrier",
        "Dwarf Spitz",
    ]
    rare = [
        "Lab Mix",
        "Pitbull/Pug",
        "Shepherd, German",
        "American Pit Bull Terrier",
        "Terrier",
    ]
    breeds = (
        common * 30
        + rare * 3
        + ["Staffordshire"] * 5
        + ["American Staffordshire Terrier"] * 4
    )
    intakes = [intake(f"A{i}", breed=breed) for i, breed in enumerate(breeds)]
    relabeled_ids = [f"B{i}" for i in range(4)]
    write_tables(
        tmp_path,
        raw_intakes=[
            *intakes,
            intake("C1", animal_type="Other", breed="Dwarf"),
            *(intake(animal_id, breed="Alsatian") for animal_id in relabeled_ids),
        ],
        raw_outcomes=[
            outcome(animal_id, breed="German Shepherd") for animal_id in relabeled_ids
        ],
    )
    assert_same_rows(
        breed_alias_discovery(spark, tmp_path).select(
            "alias", "canonical", "evidence", "is_new"
        ),
        [
            ("Lab", "Labrador Retriever", "abbreviation", True),
            ("Pitbull", "Pit Bull", "spacing", True),
            ("Shepherd, German", "German Shepherd", "word_order", True),
            ("American Pit Bull Terrier", "Pit Bull", "dropped_words", False),
            ("Staffordshire", "American Staffordshire Terrier", "dropped_words", True),
            ("Alsatian", "German Shepherd", "same_animals", True),
        ],
    )


def test_alias_discovery_allows_three_spellings_per_animal_and_ignores_placeholder_ids(
    spark, tmp_path
):
    spellings = ["Alsatian", "German Shepherd", "German Shepherd Mix"]
    write_tables(
        tmp_path,
        raw_intakes=[
            *(intake(f"A{i}", breed=breed) for i in range(3) for breed in spellings),
            *(
                intake(shared_id, breed=breed)
                for shared_id in "XYZ"
                for breed in ["Bat"] * 9 + ["Fox", "Opossum", "Skunk"]
            ),
            intake("B1", breed="Rhodesian Ridgeback"),
            intake("B2", breed="Rhodesi Ridgeback"),
        ],
    )
    assert_same_rows(
        breed_alias_discovery(spark, tmp_path).select("alias", "canonical"),
        [
            ("Alsatian", "German Shepherd"),
            ("Rhodesi Ridgeback", "Rhodesian Ridgeback"),
        ],
    )


def test_long_spellings_are_clustered_in_linear_time(spark, tmp_path):
    # Rehashing the full string at every character position would take many minutes.
    note = "😀 brown dog with a very long story " * 6000 + "end"
    write_tables(
        tmp_path,
        raw_intakes=[intake(breed=note), intake(breed=note[:99_999] + note[100_000:])],
    )
    start_time = time.monotonic()
    assert [
        row.cluster_size for row in breed_spelling_clusters(spark, tmp_path).collect()
    ] == [2, 2]
    assert time.monotonic() - start_time < 120


def test_abbreviations_in_long_names_are_matched_in_linear_time(spark, tmp_path):
    padding = "brown dog, with a very long story " * 3000
    canonical, alias = (
        f"{padding}{word} {padding}end" for word in ("retriever", "retr.")
    )
    write_tables(
        tmp_path, raw_intakes=[intake("A1", breed=canonical), intake("A2", breed=alias)]
    )
    start_time = time.monotonic()
    aliases_df = breed_alias_discovery(spark, tmp_path).select(
        "alias", "canonical", "evidence"
    )
    assert_same_rows(aliases_df, [(alias, canonical, "abbreviation")])
    assert time.monotonic() - start_time < 120
