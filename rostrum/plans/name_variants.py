"""Finding athletes who are registered twice under differently written names.

Names that match share a hash key, and each is paired only with the least id under that key. So no
names are compared pairwise, and a name held by a million ids gives about a million rows.

A name has dozens of keys but only a few words, and words can share a key only if they stand in the
same ``place``: beside the same other words, under one sex and committee. So words are shuffled by
place, and their keys are made and compared within the task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    format_string,
    inline_outer,
    isnull,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from rostrum.functions.aggregates import has_multiple_values
from rostrum.functions.names import half_keys, name_words, typo_keys
from rostrum.operators.skew import Lookup, estimate_salt_counts, estimate_task_count
from rostrum.plans.identity import explode_birth_cohorts, registrations
from rostrum.sources.checkpoints import checkpoint, checkpoint_and_measure

# Ways in which two spellings of a name differ, from the surest match to the least sure.
VARIANT_TYPES = (
    "case or spacing",
    "accents or punctuation",
    "word order",
    "one letter",
)
# Marks an id that belongs to a group of variants and is spelled like the id it is paired with.
SAME_SPELLING = "same spelling"

_BLOCKING_COLUMNS = ("sex", "noc")
_PERSON_COLUMNS = ("id", "name", "birth_year", "sport")
_COARSE_COHORT_YEARS = 6
# For the keys that are made of it, a word counts as this many of a task's rows.
_ROWS_PER_WORD = 8
# Every word carries its name along, so a longer name than this travels under a stand-in.
_MAX_INLINE_NAME_LENGTH = 100


def find_variants(entries: DataFrame, max_birth_gap: int = 2) -> DataFrame:
    """Ids that look like a lower ``matched_id`` registered again under another spelling.

    Both have the same sex and committee. Their birth years are at most ``max_birth_gap`` apart, or
    either is unknown and the sport is the same. Regardless of case, accents and punctuation, their
    names have the same letters however they are spaced, or the same words in any order but for one
    letter added, dropped, changed or swapped. ``difference`` says how the names differ, and
    ``same_sport`` is further evidence for whoever checks the list.

    Where several spellings meet, all ids are paired with one of them, so two variants are linked
    directly or through that id. Ids written exactly like it are listed as 'same spelling'.
    Namesakes that meet no other spelling are not listed.
    """
    people = (
        registrations(entries).select(*_PERSON_COLUMNS, *_BLOCKING_COLUMNS).distinct()
    )
    is_long = length("name") > _MAX_INLINE_NAME_LENGTH
    worded, totals = checkpoint_and_measure(
        people.withColumns(
            {"words": name_words(col("name")), "spelling": xxhash64("name")}
        ),
        n_words=F.sum(size("words") + 2),
        n_long=count_if(is_long),
    )
    long = _with_surrogate_names(worded.filter(is_long))
    words = _explode_words_into_blocks(
        worded.filter(~is_long).unionByName(long.drop("full_name"))
    )
    crowded = list(estimate_salt_counts(words, col("place"), _ROWS_PER_WORD))
    is_crowded = col("place").isin(crowded)
    n_tasks = estimate_task_count(
        entries.sparkSession, (totals["n_words"] or 0) * _ROWS_PER_WORD
    )
    pairs = _match_with_windows(words.filter(~is_crowded), max_birth_gap, n_tasks)
    if crowded:
        pairs = pairs.unionByName(
            _match_with_join(words.filter(is_crowded), max_birth_gap)
        )
    pairs = _order_pairs_by_id(pairs.filter(col("id") != col("matched_id"))).distinct()
    return _select_best_matches(
        _restore_full_names(pairs, long) if totals["n_long"] else pairs
    )


def _with_surrogate_names(people: DataFrame) -> DataFrame:
    """Keep ``full_name`` aside, for a short ``name`` that sorts alike among the names of its id."""
    rank = dense_rank().over(Window.partitionBy("id").orderBy("name"))
    stand_in = format_string(
        "%s%010d", left("name", lit(_MAX_INLINE_NAME_LENGTH)), rank
    )
    return people.withColumn("full_name", col("name")).withColumn("name", stand_in)


def _restore_full_names(pairs: DataFrame, stand_ins: DataFrame) -> DataFrame:
    names = stand_ins.select("id", "name", "full_name").distinct()
    # A lookup too large to broadcast samples the pairs first, which would repeat all the matching.
    pairs = checkpoint(pairs)
    for id_column, name in (("id", "name"), ("matched_id", "matched_name")):
        named = Lookup(names.toDF(id_column, name, "full"), [id_column, name]).join(
            pairs, "left"
        )
        pairs = named.withColumn(name, coalesce("full", name)).drop("full")
    return pairs


def _match_with_windows(
    words: DataFrame, max_birth_gap: int, n_tasks: int
) -> DataFrame:
    """Each word beside the anchors of its keys. One shuffle by place serves all the windows."""
    same_slot, same_key = (
        Window.partitionBy(name, "place") for name in ("slot", "key")
    )

    def contested(rows: DataFrame, group: WindowSpec) -> DataFrame:
        return (
            rows.select("*", _has_match_candidates(group))
            .filter("has_rivals")
            .drop("has_rivals")
        )

    slotted = contested(
        _explode_sub_blocks(words.repartition(n_tasks, "place")), same_slot
    )
    candidates = (
        contested(_with_coarse_keys(slotted, max_birth_gap), same_key)
        .drop("key")
        .distinct()
    )
    keyed = contested(_with_typo_keys(candidates, max_birth_gap), same_key)
    return keyed.withColumn("anchor", _anchor().over(same_key)).select(
        *keyed.columns, *_matched_columns()
    )


def _match_with_join(words: DataFrame, max_birth_gap: int) -> DataFrame:
    """The same pairs for places too crowded for one task, whose keys are aggregated and joined."""
    halves = _with_coarse_keys(_explode_sub_blocks(checkpoint(words)), max_birth_gap)
    contested = (
        halves.groupBy("key")
        .agg(_has_match_candidates())
        .filter("has_rivals")
        .select("key")
    )
    candidates = checkpoint(
        Lookup(contested, ["key"]).join(halves, "semi").drop("key").distinct()
    )

    keyed = _with_typo_keys(candidates, max_birth_gap)
    anchors = (
        keyed.groupBy("key")
        .agg(_anchor().alias("anchor"), _has_match_candidates())
        .filter("has_rivals")
    )
    return Lookup(anchors.select("key", *_matched_columns()), ["key"]).join(keyed)


def _with_coarse_keys(words: DataFrame, max_birth_gap: int) -> DataFrame:
    """Rough keys. A word that shares none has no match, and is spared its many typo keys."""
    return _with_blocking_keys(
        words,
        half_keys,
        explode_birth_cohorts(
            _blocking_birth_year(), max_birth_gap, _COARSE_COHORT_YEARS
        ),
    )


def _with_typo_keys(words: DataFrame, max_birth_gap: int) -> DataFrame:
    return _with_blocking_keys(
        words, typo_keys, explode_birth_cohorts(_blocking_birth_year(), max_birth_gap)
    )


def _blocking_birth_year() -> Column:
    return when(~col("by_sport"), col("birth_year"))


def _anchor() -> Column:
    return F.min(when(_is_anchor_candidate(), struct(*_PERSON_COLUMNS)))


def _matched_columns() -> list[Column]:
    return [col("anchor")[name].alias(f"matched_{name}") for name in _PERSON_COLUMNS]


def _is_anchor_candidate() -> Column:
    """Where people meet by sport, the anchor is undated, as two dated ones need not fit."""
    return ~col("by_sport") | isnull("birth_year")


def _order_pairs_by_id(pairs: DataFrame) -> DataFrame:
    matched = [f"matched_{name}" for name in _PERSON_COLUMNS]
    is_in_order = col("matched_id") < col("id")
    sides = zip([*_PERSON_COLUMNS, *matched], [*matched, *_PERSON_COLUMNS])
    ordered = [when(is_in_order, col(a)).otherwise(col(b)).alias(a) for a, b in sides]
    return pairs.select(*_BLOCKING_COLUMNS, *ordered)


def _has_match_candidates(group: WindowSpec | None = None) -> Column:
    """Whether a key has several ids, and several words or, for the blank word, several names."""
    has_anchor = (
        F.max(_is_anchor_candidate())
        if group is None
        else F.max(_is_anchor_candidate()).over(group)
    )
    return (
        has_multiple_values("id", group)
        & has_multiple_values("spelling", group)
        & has_anchor
    ).alias("has_rivals")


def _with_blocking_keys(
    words: DataFrame, keys_of: Callable[[Column], Column], cohort: Column
) -> DataFrame:
    """One row per ``key``: a slot, a cohort and one of the word's own keys."""
    expanded = words.withColumn("key", explode(keys_of(col("word")))).select(
        "*", cohort
    )
    return expanded.withColumn("key", xxhash64("slot", "cohort", "key")).drop("cohort")


def _explode_words_into_blocks(worded: DataFrame) -> DataFrame:
    """One row per ``word``, with a ``place`` for all that must be equal, the other words too.

    Every name also gets two blank words. In one's place the names with the very same words meet,
    and in the other's those with the same letters.
    """
    all_words = aggregate(
        array_distinct("words"),
        lit(0).cast("bigint"),
        lambda total, word: total.bitwiseXOR(xxhash64(word)),
    )

    def place(word: Column, rest: Column) -> Column:
        return struct(word.alias("word"), rest.alias("rest"))

    places = transform(
        array_union("words", lit([""])),
        lambda word: place(word, col("all_words").bitwiseXOR(xxhash64(word))),
    )
    unspaced = place(lit(""), xxhash64(lit("letters"), array_join("words", "")))
    # Through a generator the hash is computed once per name, not anew for each of its words.
    summed = worded.filter("size(words) > 0").withColumn(
        "all_words", explode(array(all_words))
    )
    words = summed.select("*", inline_outer(array_append(places, unspaced)))
    spelling = when(col("word") == "", col("spelling")).alias("spelling")
    where = xxhash64(*_BLOCKING_COLUMNS, "rest").alias("place")
    return words.select(*_PERSON_COLUMNS, *_BLOCKING_COLUMNS, "word", spelling, where)


def _explode_sub_blocks(words: DataFrame) -> DataFrame:
    """One row per ``slot`` of a place: people meet ``by_sport``, and the dated by age too."""
    scopes = when(isnull("birth_year"), lit([True])).otherwise(lit([True, False]))
    slot = xxhash64("place", "by_sport", when(col("by_sport"), col("sport")))
    spelled = words.withColumn("spelling", coalesce("spelling", xxhash64("word")))
    return spelled.withColumn("by_sport", explode(scopes)).withColumn("slot", slot)


def _select_best_matches(pairs: DataFrame) -> DataFrame:
    """One row per pair of ids, showing the two registrations that match best.

    Equal names are shown only if there are no others, as they would hide the variant spelling.
    """

    def tidied(name: str) -> Column:
        return regexp_replace(lower(name), r"\s", "")

    words = col("words")
    matched_words = col("matched_words")
    n_new_words = size(array_except(words, matched_words))
    same_letters = array_join(words, "") == array_join(matched_words, "")
    distance = (
        when(tidied("name") == tidied("matched_name"), 0)
        .when(same_letters, 1)
        .when(n_new_words == 0, 2)
        .otherwise(3)
    )
    # Keys are hashes, so unrelated names can meet by chance in a very large archive.
    confirmed = pairs.withColumns(
        {
            "words": name_words(col("name")),
            "matched_words": name_words(col("matched_name")),
        }
    ).filter(same_letters | (n_new_words <= 1))
    other_sport = ~(col("sport") == col("matched_sport")).eqNullSafe(True)
    shown = [
        "name",
        "matched_name",
        *_BLOCKING_COLUMNS,
        "birth_year",
        "matched_birth_year",
    ]
    alike = (col("name") == col("matched_name")).alias("alike")
    evidence = struct(
        alike, other_sport.alias("other_sport"), distance.alias("distance"), *shown
    )
    best = confirmed.groupBy("id", "matched_id").agg(F.min(evidence).alias("best"))
    difference = lit(list(VARIANT_TYPES))[col("best.distance")]
    return best.select(
        "id",
        "matched_id",
        *[f"best.{name}" for name in shown],
        when(col("best.alike"), SAME_SPELLING)
        .otherwise(difference)
        .alias("difference"),
        (~col("best.other_sport")).alias("same_sport"),
    )
