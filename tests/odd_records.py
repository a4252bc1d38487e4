"""Source tables dominated by edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import csv
import io
import random

from kennelworks.datasets import DATASETS, INTAKES, OUTCOMES, Dataset
from tests.records import day, as_feed_record

CATCH_ALL_ID = "A000000000"

EDGE_CASE_IDS = [
    None,
    "",
    "a7",
    "A7 ",
    "Ä7",
    "\U0001f415",
    "Ａ",
    "#7",
    '"',
    "A,7",
    "A\n7",
    "NULL",
]
TYPES = ["Dog"] * 8 + ["Cat"] * 6 + ["Bird", "dog", "Cat ", "", None]
BREEDS = (
    ["Pit Bull Mix"] * 9
    + ["Pug"] * 8
    + [None] * 6
    + [
        "",
        "/",
        "/Pug",
        "Pug/",
        "Pug/Beagle/Boxer",
        "Black/Tan Hound",
        "Black/Tan Hound/Beagle",
        "black/tan hound",
        "AMERICAN PIT BULL TERRIER",
        "American Pit Bull Terrier/Boxer",
        "Queensland Heeler Mixed",
        "Oriental Sh Mix",
        "Oriental Sh",
        " Pit Bull Mix ",
        "Pit Bul Mix",
        "Pit Bul Mx",
        "Lab Mix",
        "Ratón Terrier",
        "Raton Terrier",
        "100% Pug",
        'Pug\'s \\ "kin"',
        "Pit Bull Mi\U0001f415",
        "x\nlab mix",
    ]
)
AGES = (
    ["2 years"] * 12
    + ["3 months"] * 12
    + [
        None,
        "",
        " ",
        "1 year",
        "12 months",
        "3 years",
        "8 Years",
        "-1 years",
        "+3 WEEKS",
        "0 days",
        "1  year",
        "5",
        "two years",
        "2.5 years",
        "999999 years",
        "1000000 days",
        " years",
        "2 years old",
        "2 yearss",
        "٣ days",
        "2 years\n",
        "4 decades",
        "2\tdays",
        "1 DAY",
    ]
)
EDGE_CASE_TIMESTAMPS = [
    "2022-02-30T10:00:00",
    "2022-02-01T24:00:00",
    "2022-02-01T10:60:00",
    "2022-02-01T10:00:60",
    "2022-2-1T10:00:00",
    "0000-01-01T00:00:00",
    "2022-02-01 10:00:00",
    " 2022-02-01T10:00:00",
    "02/01/2022 10:00",
    "",
    "2022-03-13T02:30:00",
    "2022-11-06T01:30:00",
    "2020-02-29T23:59:59",
    "1969-12-31T23:59:59",
]
FRACTIONAL_SECONDS = [".000"] * 40 + [
    ".5",
    ".500",
    ".000001",
    ".999999",
    ".1234567",
    ".",
    "",
    ".000Z",
    ".000\n",
]
BIRTH_DATES = [f"{day(-400 * years)}T00:00:00" for years in range(9)] * 4 + [
    None,
    "1970-01-01T00:00:00",
    "0001-01-01T00:00:00",
    "1582-10-10T00:00:00",
    "9999-12-31T00:00:00",
    "2021-02-29T00:00:00",
    "2021-02-01",
]
TEXTS = {
    "intake_type": [*INTAKES.listed_types, "Stray", "Stray", "stray", "Found", None],
    "intake_condition": ["Normal", "Normal", "Sick", "", None],
    "sex_upon_intake": [
        "Intact Male",
        "Intact Female",
        "Spayed Female",
        "Unknown",
        "intact male",
        None,
    ],
    "sex_upon_outcome": [
        "Intact Male",
        "Neutered Male",
        "Spayed Female",
        "Unknown",
        "",
        None,
    ],
    "found_location": [
        "1 Elm St in Alder (ZZ)",
        "Elm St and Oak St in Birch Falls (ZZ)",
        "Alder (ZZ)",
        "Outside Jurisdiction",
        'By the "old" mill,\r\nin a box \\',
        "",
        None,
    ],
    "outcome_type": ["Adoption"] * 8
    + [*OUTCOMES.listed_types, "adoption", "Adoption ", None, None],
    "outcome_subtype": ["Foster Home", "SCRP", "", None, None],
    "color": ["Black", "Black", "Black/Tan", "White", None],
    "name": [
        None,
        None,
        "",
        "None",
        "*Rex",
        "Zoë",
        "Zoë",
        *(f"Pet {number}" for number in range(20)),
    ],
}

BREED_RULES = [
    {
        "rule_id": rule_id,
        "priority": priority,
        "animal_type": animal_type,
        "needles": substrings,
        "canonical": canonical,
    }
    for rule_id, priority, animal_type, substrings, canonical in [
        (7, 1, "Dog", ["PIT", None, "mix"], "Pit Bull Mix"),
        (3, 1, None, ["pit bull"], "Pit Bull"),
        (4, 2, None, ["100%"], "Purebred"),
        (5, 2, None, ["p_g"], "No wildcard"),
        (6, 2, None, ["RATÓN"], "Ratter"),
        (8, 3, "Cat", ['\\ "'], "Quoted"),
        (9, 9, "Bird", [], "Any bird"),
    ]
]


def _random_record(rng: random.Random, dataset: Dataset) -> tuple[dict, int]:
    """Return a random record and its day number. About a third of the records use the catch-all ID."""
    animal_number = rng.randrange(260)
    animal_id = rng.choices(
        [f"A{animal_number}", CATCH_ALL_ID, rng.choice(EDGE_CASE_IDS)], [19, 10, 1]
    )[0]
    day_number = 3 * animal_number + rng.choice([0, 0, 1, 2, 9, 69, 70, 71, 140, 160])
    time_of_day = rng.choice(
        ["00:00:00", "10:00:00", "10:00:01", "18:00:00", "23:59:59"]
    )
    timestamp = (
        rng.choice(EDGE_CASE_TIMESTAMPS)
        if rng.random() < 0.05
        else f"{day(day_number)}T{time_of_day}"
    )
    timestamp += rng.choice(
        FRACTIONAL_SECONDS
        if dataset.times_have_fraction
        else [""] * 40 + [".000", "Z", "\n"]
    )
    values = {column: rng.choice(choices) for column, choices in TEXTS.items()} | {
        "animal_id": animal_id,
        "animal_type": rng.choice(TYPES),
        "breed": rng.choice(BREEDS),
        dataset.age_column: rng.choice(AGES),
        "datetime": None if rng.random() < 0.02 else timestamp,
        "date_of_birth": rng.choice(BIRTH_DATES),
    }
    values["datetime2"] = values["monthyear"] = rng.choice(
        [values["datetime"]] * 8 + [None, "unknown"]
    )
    return {column: values[column] for column in dataset.raw_columns}, day_number


def _duplicate_records(
    rng: random.Random, records: list[tuple[dict, int]], count: int
) -> list[tuple[dict, int]]:
    """Return `count` sampled duplicates, each an exact copy or differing only in color or the last column."""
    return [
        (
            record | rng.choice([{}, {"color": "Blue"}, {list(record)[-1]: "again"}]),
            day_number,
        )
        for record, day_number in rng.choices(records, k=count)
    ]


def _csv_text(rng: random.Random, dataset: Dataset) -> str:
    header = rng.sample([*dataset.raw_columns, "kennel"], rng.choice([11, 13, 13]))
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_end,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 40, 40, 40])):
        record, _ = _random_record(rng, dataset)
        fields = [
            record.get(column) or rng.choice(["", "NULL", "n/a", "#N/A N/A", " NA"])
            for column in header
        ]
        writer.writerow(
            rng.choices(
                [fields, fields[:4], [*fields, ""], [*fields, "a,b", "c"]],
                [17, 1, 1, 1],
            )[0]
        )
        buffer.write(rng.choices(["", line_end, f"  {line_end}"], [18, 1, 1])[0])
    byte_order_mark = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
    return byte_order_mark + buffer.getvalue().removesuffix(rng.choice(["", line_end]))


def edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {"breed_rules": BREED_RULES}
    files = [("full", "intakes", ""), ("full", "licences", "tag\n17\n")]
    for dataset in DATASETS:
        raw_records = [_random_record(rng, dataset) for _ in range(2000)]
        raw_records += (
            _duplicate_records(rng, raw_records, 200)
            + [(dict.fromkeys(dataset.raw_columns), 1)] * 2
        )
        feed_records = [_random_record(rng, dataset) for _ in range(500)]
        feed_records += _duplicate_records(rng, feed_records + raw_records[:500], 200)
        record_ids = rng.sample(range(10_000), len(feed_records))
        tables[dataset.raw_table] = [record for record, _ in raw_records]
        tables[dataset.feed_table] = [
            as_feed_record(
                record,
                record_id,
                max(day_number + rng.choice([-1, 0, 0, 3, 4, 40]), 650),
            )
            for record_id, (record, day_number) in zip(record_ids, feed_records)
        ]
        files += [
            (source, dataset.name, _csv_text(rng, dataset))
            for source in ["full", "fixture"] * 6
        ]
    tables["csv_exports"] = [
        {
            "file_id": file_id,
            "source_name": source,
            "dataset": dataset_name,
            "csv_text": text,
        }
        for file_id, (source, dataset_name, text) in enumerate(files)
    ]
    return tables
