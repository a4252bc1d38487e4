"""Propose alias rules for different names that likely refer to the same breed.

To avoid pairwise comparison, candidate variants are generated for each name and equi-joined
to the observed names. Co-occurrence on animal id also links names that are textually unrelated
but recorded for the same animals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennelworks.datasets import DATASETS
from kennelworks.functions.breeds import (
    BLACK_AND_TAN,
    BLACK_AND_TAN_CLEANED,
    clean_breed,
    standardize_breed,
)
from kennelworks.operators.frames import aggregate, labelled_union, union_all
from kennelworks.operators.joins import lookup_join
from kennelworks.operators.profiles import count_combinations
from kennelworks.operators.ranking import top_n_per_group
from kennelworks.shelter import Shelter, Source
from kennelworks.storage import materialize

# Minimum fraction of a name's evidence that must support the same match.
MIN_CONFIDENCE = 0.8

# Minimum number of animals that two textually unrelated names must share to be linked.
MIN_SHARED_ANIMALS = 3

# A name with dropped words becomes canonical only if it is at least this many times as frequent as the full name.
CANONICAL_NAME_FACTOR = 3

# An abbreviation must both keep and drop at least this many letters of the word.
ABBREVIATION_LETTERS = 2


def _normalize_name(breed: Column) -> Column:
    """Remove the words 'Mix' and 'Mixed' from a breed name and normalize its whitespace."""
    return F.trim(F.regexp_replace(breed, r"(?i)(?:\s|\bmix(?:ed)?\b)++", " "))


def breed_names(records: DataFrame) -> DataFrame:
    """Return one row per lowercase breed ``name``, splitting crossbreeds into their parent breeds.

    Each row has the most frequent spelling (``written``) and ``animal_type``, and the row count (``rows``).
    Standardized names are included too, since a rule may cover only some spellings of an alias.
    """
    # The slash in the black-and-tan color is not a crossbreed separator, regardless of case.
    parents = F.split(
        F.regexp_replace("breed", f"(?i){BLACK_AND_TAN}", BLACK_AND_TAN_CLEANED), "/"
    )
    parent_counts = count_combinations(records, ["animal_type", "breed"]).withColumn(
        "parent", F.explode(parents)
    )
    spellings = F.array_distinct(
        F.array(
            _normalize_name(F.col("parent")),
            _normalize_name(standardize_breed(F.col("parent"))),
        )
    )
    with_spellings = parent_counts.withColumn("written", F.explode(spellings))
    spelling_counts = aggregate(
        with_spellings, ["written", "animal_type"], rows="sum(row_count)"
    )
    names = aggregate(
        spelling_counts.filter("written <> ''"),
        [F.lower("written").alias("name")],
        usual="min(struct(-rows AS negated_rows, written, animal_type))",
        rows="sum(rows)",
    )
    return names.select("name", "usual.written", "usual.animal_type", "rows")


def _letters_key_expr(text_expr: str) -> str:
    """Return SQL for a fixed-size hash key that ignores whitespace and punctuation."""
    return rf"xxhash64(regexp_replace({text_expr}, r'[^\p{{L}}\p{{N}}]', ''))"


def _split_point_hashes(names: DataFrame) -> DataFrame:
    """Return one row per character of each name, with hashes of the prefix, the suffix and the following words.

    Alphanumeric characters are hashed with their position, counted from the start for the inclusive prefix (``head``)
    and from the end for ``tail`` and ``later_words``. Cumulative XORs compute all three in time linear in name length.
    """
    # Compute per-name values before exploding, or they would be recomputed for every character.
    keyed = names.selectExpr(
        "xxhash64(name) AS item",
        f"{_letters_key_expr('name')} AS key",
        "split(name, ' ') AS words",
    )
    words = keyed.selectExpr(
        "item", "key", "posexplode(words) AS (index, word)"
    ).withColumn("size", F.length("word"))
    characters = words.selectExpr(
        "item", "key", "index", "size", "posexplode(split(word, '')) AS (at, letter)"
    )
    name_window = "OVER (PARTITION BY item)"
    running_window = "OVER (PARTITION BY item ORDER BY index, at)"
    flagged = characters.withColumn("counts", F.col("letter").rlike(r"[\p{L}\p{N}]"))
    indexed = flagged.selectExpr(
        "*",
        f"count_if(counts) {running_window} AS place",
        f"count_if(counts) {name_window} AS total",
    )
    forward_hash, backward_hash = (
        f"bit_xor(IF(counts, xxhash64({position}, letter), 0))"
        for position in ("place", "place - total - 1")
    )
    return indexed.selectExpr(
        "item",
        "key",
        "index",
        "at + 1 AS kept",
        "size - at - 1 AS lost",
        f"max(index) {name_window} > 0 AS several",
        f"{forward_hash} {running_window} AS head",
        f"{backward_hash} {name_window} ^ {backward_hash} {running_window} AS tail",
        f"{backward_hash} {name_window} ^ {backward_hash} OVER (PARTITION BY item ORDER BY index) AS later_words",
    )


def _abbreviation_keys(names: DataFrame) -> DataFrame:
    """Match each name (``item``) to its observed abbreviations (``key``): one word truncated, or a first-word prefix alone."""
    split_points = materialize(_split_point_hashes(names))
    truncations = split_points.filter(
        f"several AND least(kept, lost) >= {ABBREVIATION_LETTERS}"
    )
    first_word_prefixes = truncations.filter(
        f"index = 0 AND kept > {ABBREVIATION_LETTERS}"
    )
    candidates = truncations.selectExpr("item", "head ^ later_words AS cut").union(
        first_word_prefixes.select("item", "head")
    )
    return candidates.join(
        split_points.selectExpr("key", "head ^ tail AS cut").distinct(), "cut"
    ).drop("cut")


def _short_form_keys(names: DataFrame, min_rows: int) -> DataFrame:
    """Return the join ``key`` of each candidate variant of a name, with the variant type as ``evidence``."""
    full_names = names.filter(F.col("rows") >= min_rows).withColumn(
        "words", F.split("name", " ")
    )
    multiword_names = full_names.filter("size(words) > 1")
    abbreviations = (
        multiword_names.withColumn("item", F.xxhash64("name"))
        .hint("merge")
        .join(_abbreviation_keys(names), "item")
    )

    def build_variant_keys(df: DataFrame, words_expr: str) -> DataFrame:
        variants = df.selectExpr("name", "animal_type", "rows", f"{words_expr} AS form")
        return variants.withColumn(
            "key", F.expr(_letters_key_expr("array_join(form, '')"))
        ).drop("form")

    word_slices = "slice(words, 2, size(words)), slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 2)"
    return labelled_union(
        "evidence",
        {
            "spacing": build_variant_keys(full_names, "words"),
            "word_order": build_variant_keys(
                multiword_names, "concat(slice(words, 2, size(words)), array(words[0]))"
            ),
            "dropped_words": build_variant_keys(
                multiword_names, f"explode(array({word_slices}))"
            ),
            "abbreviation": abbreviations.select("name", "animal_type", "rows", "key"),
        },
    )


def _find_name_variants(names: DataFrame, min_rows: int) -> DataFrame:
    """Link each ``name`` to the ``other`` name of which it is a respaced, reordered or shortened variant."""
    # An ambiguous variant shared by many names, such as 'Terrier', gets a low confidence.
    best_candidates = aggregate(
        _short_form_keys(names, min_rows),
        ["key", "evidence"],
        best="max(struct(rows, name, animal_type))",
        confidence="max(rows) / sum(rows)",
    )
    matches = (
        names.withColumn("key", F.expr(_letters_key_expr("name")))
        .join(best_candidates, "key")
        .filter("name <> best.name")
    )
    # Dropping words can match a breed of another species (dwarf rabbit vs. dwarf pig), so require the same animal type.
    valid_matches = matches.filter(
        "evidence <> 'dropped_words' OR animal_type <=> best.animal_type"
    )
    return valid_matches.selectExpr(
        "name", "best.name AS other", "evidence", "confidence"
    )


def _find_cooccurring_names(records: DataFrame, min_animals: float) -> DataFrame:
    """Link each ``name`` to the ``other`` name most often recorded for the same animals.

    Each of an id's names is linked to its most frequent one. An id with many names is probably shared by
    several animals, so its link weights are normalized to sum to one.
    """
    single_breeds = records.filter(
        ~clean_breed(F.col("breed")).contains("/") & F.isnotnull("animal_id")
    )
    normalized = count_combinations(single_breeds, ["animal_id", "breed"]).withColumn(
        "name", F.lower(_normalize_name(F.col("breed")))
    )
    name_counts = materialize(
        aggregate(
            normalized.filter("name <> ''"),
            ["animal_id", "name"],
            rows="sum(row_count)",
        )
    )
    animal_stats = aggregate(
        name_counts,
        ["animal_id"],
        usual="max(struct(rows, name)).name",
        names="count(*)",
        seen="sum(rows)",
    )
    # An animal recorded repeatedly under a single name is evidence against that name being an alias.
    links = lookup_join(
        name_counts, materialize(animal_stats.filter("seen > 1")), ["animal_id"]
    ).filter("name <> usual OR names = 1")
    weighted_pairs = links.selectExpr(
        "inline(array_distinct(array(struct(name, usual), struct(usual AS name, name AS usual)))) AS (name, other)",
        "CAST(1 / greatest(names - 1, 1) AS DECIMAL(18, 12)) AS weight",
    )
    best_matches = aggregate(
        aggregate(weighted_pairs, ["name", "other"], animals="sum(weight)"),
        ["name"],
        best="max(struct(animals, other))",
        confidence="double(max(animals)) / double(sum(animals))",
    )
    valid_matches = best_matches.filter(
        (F.col("name") != F.col("best.other")) & (F.col("best.animals") >= min_animals)
    )
    return valid_matches.selectExpr(
        "name", "best.other", "'same_animals' AS evidence", "confidence"
    )


def breed_alias_discovery(
    spark: SparkSession,
    source: Source,
    min_confidence: float = MIN_CONFIDENCE,
    min_rows: int = 1,
    min_animals: float = MIN_SHARED_ANIMALS,
) -> DataFrame:
    """Propose alias rules for staff review: one row per ``alias``, with its suggested ``canonical`` name.

    Scans all records. Variants are generated for names with at least ``min_rows`` rows (all names by
    default). Textually unrelated names must co-occur for at least ``min_animals`` animals.

    A shortened name maps to the full name, unless it drops whole words and is far more frequent; otherwise
    the rarer name maps to the more frequent one. ``evidence`` is the match type, ``confidence`` is the fraction
    of that evidence supporting the match, and ``is_new`` flags pairs that standardization does not yet unify.
    """
    shelter = Shelter.at(spark, source)
    records = union_all(
        shelter.raw(dataset).select("animal_id", "animal_type", "breed")
        for dataset in DATASETS
    )
    names = materialize(breed_names(records))
    links = _find_name_variants(names, min_rows).union(
        _find_cooccurring_names(records, min_animals)
    )
    links = materialize(links.filter(F.col("confidence") >= min_confidence))
    for join_key in ("name", "other"):
        links = lookup_join(
            links,
            names.selectExpr(
                f"name AS {join_key}", f"struct(rows, written) AS {join_key}_use"
            ),
            [join_key],
        )

    name_is_alias = f"""CASE evidence
        WHEN 'abbreviation' THEN true
        WHEN 'dropped_words' THEN name_use.rows < {CANONICAL_NAME_FACTOR} * other_use.rows
        ELSE name_use < other_use END"""
    directed_links = links.selectExpr(
        "*",
        f"IF({name_is_alias}, name_use, other_use) AS old",
        f"IF({name_is_alias}, other_use, name_use) AS new",
    )
    proposals = directed_links.selectExpr(
        "old.written AS alias",
        "new.written AS canonical",
        "evidence",
        "confidence",
        "old.rows AS alias_rows",
        "new.rows AS canonical_rows",
    )
    ranking_order = [
        F.desc("canonical_rows"),
        F.desc("confidence"),
        "canonical",
        "evidence",
    ]
    best_proposals = top_n_per_group(proposals, ["alias"], ranking_order, 1).drop(
        "position"
    )
    return best_proposals.withColumn(
        "is_new",
        standardize_breed(F.col("alias")) != standardize_breed(F.col("canonical")),
    )
