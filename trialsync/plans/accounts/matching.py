"""Record linkage between study staff and their existing accounts under other email addresses.

Four features are extracted from people and account handles (logins and addresses). For each
agreement pattern, accounts are grouped into blocks by the values of its features. The model cannot
distinguish accounts within a block, so a person is joined to one row per block, holding its size
and minimum account id. This avoids pairwise comparisons within a block, even for common surnames.
A block with multiple accounts is reported as a tie.

There is no labelled data, so the model estimates how often each pattern agrees by chance. It
repeats the search with decoys: synthetic records that combine features of different people and so
have no account. The excess of real matches over decoy matches estimates the true matches. See
Elias and Gygi, "Target-decoy search strategy for increased confidence in large-scale protein
identifications by mass spectrometry" (Nature Methods, 2007).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialsync.functions.names import (
    extract_address_features,
    extract_initial,
    surname_key,
)
from trialsync.functions.text import normalise_lowercase, empty_to_null, tidy
from trialsync.operators.joins import join_lookup
from trialsync.operators.rows import compute_once, repartition_evenly
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.workspace import materialize, resolve_output_folder

# An agreement pattern is a bitmask of features. Candidates match on all features except the
# surname (7), or on the surname and any subset of the other features (8 to 15).
_TRAIT_BITS = {"initial": 1, "number": 2, "domain": 4, "surname": 8}
_PATTERNS = range(7, 16)

# Decoys are generated within hash buckets of about this many people.
_PEOPLE_PER_BUCKET = 10_000

# One in this many people is held out from training to evaluate the model.
_HOLDOUT_MODULUS = 5


def _account_handles(accounts: DataFrame) -> DataFrame:
    """Explode each account into its normalised, non-empty login and email address."""
    handle = F.explode(
        F.array(
            normalise_lowercase("user_name__v"), normalise_lowercase("user_email__v")
        )
    ).alias("handle")
    return accounts.select("account_id", handle).filter(F.col("handle") != "")


def _first_account_per_handle(handles: DataFrame) -> DataFrame:
    return handles.groupBy("handle").agg(F.min("account_id").alias("account_id"))


def _unmatched_handles(handles: DataFrame, people: DataFrame) -> DataFrame:
    """Return distinct handles, excluding those of accounts with an exact address match."""
    addresses = people.select(F.col("address").alias("handle")).dropna()
    matched_ids = join_lookup(handles, addresses, ["handle"], "left_semi").select(
        "account_id"
    )
    matched = (
        handles.join(matched_ids, "account_id", "left_semi").select("handle").distinct()
    )
    return join_lookup(
        _first_account_per_handle(handles), matched, ["handle"], "left_anti"
    )


def _match_people_by_address(changes: DataFrame, handles: DataFrame) -> DataFrame:
    """Deduplicate people by address (or name if missing) and join accounts on exact address."""
    variants = changes.select("email__clin", "first_name__v", "last_name__v").distinct()
    variants = variants.select(
        empty_to_null(normalise_lowercase("email__clin")).alias("address"),
        tidy("first_name__v").alias("first_name"),
        tidy("last_name__v").alias("last_name"),
    )
    person = F.coalesce(
        "address", normalise_lowercase(F.concat_ws(" ", "first_name", "last_name"))
    )
    people = (
        variants.groupBy(person.alias("person"))
        .agg(F.max(F.struct("address", "last_name", "first_name")).alias("fullest"))
        .filter(F.col("person") != "")
        .select("person", "fullest.*")
    )
    return join_lookup(
        people,
        _first_account_per_handle(handles).toDF("address", "own_account_id"),
        ["address"],
    )


def _build_match_probes(people: DataFrame) -> DataFrame:
    """Build feature rows for each person and their ``decoy``, one per surname variant."""
    features = extract_address_features(F.col("address"))
    features["initial"] = F.coalesce(
        features["initial"], extract_initial(F.col("first_name"))
    )
    surnames = F.array_distinct(
        F.array(features.pop("surname"), surname_key(F.col("last_name")))
    )

    # A decoy keeps the surname and takes each other feature from a different row, in hash order.
    bucket = F.pmod(
        F.xxhash64("person"), F.lit(people.count() // _PEOPLE_PER_BUCKET + 1)
    )
    window = Window.partitionBy(bucket).orderBy(F.xxhash64("person"), "person")

    def shift_feature(feature: str, offset: int) -> Column:
        shifted = (
            shift(F.struct(feature), offset).over(window) for shift in (F.lag, F.lead)
        )
        return F.coalesce(*shifted)[feature].alias(feature)

    real = F.struct(F.lit(False).alias("decoy"), *features)
    decoy = F.struct(
        F.lit(True).alias("decoy"),
        *(shift_feature(f, n) for n, f in enumerate(features, 1)),
    )
    return (
        compute_once(people, surnames=surnames, **features)
        .select("person", "surnames", F.array(real, decoy).alias("both"))
        .select("person", "surnames", F.inline("both"))
        .withColumn("surname", F.explode("surnames"))
    )


def _blocking_keys(features: DataFrame, *keep: str) -> DataFrame:
    """Emit a hashed blocking ``key`` per row for each ``pattern`` with no null features."""

    def build_key(pattern: int) -> Column:
        names = [feature for feature, bit in _TRAIT_BITS.items() if pattern & bit]
        all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in names)
        key = (
            f"CASE WHEN {all_non_null} THEN xxhash64({pattern}, {', '.join(names)}) END"
        )
        return F.expr(f"struct({pattern} AS pattern, {key} AS key)")

    return features.select(*keep, F.inline(F.array(*map(build_key, _PATTERNS)))).dropna(
        subset="key"
    )


def _candidates(probes: DataFrame, handles: DataFrame) -> DataFrame:
    """Return candidate accounts per probe, each with its best ``pattern`` and block ``size``.

    Each matching block is represented by its minimum account id.
    """
    features = compute_once(handles, **extract_address_features(F.col("handle")))
    blocks = (
        _blocking_keys(features, "account_id", "handle")
        .groupBy("key")
        .agg(
            F.count_distinct("account_id").alias("size"),
            F.min(F.struct("account_id", "handle")).alias("head"),
        )
    )
    rank_key = F.struct(
        F.bit_count("pattern").alias("traits"), "pattern", "size", "head.handle"
    )
    return (
        join_lookup(_blocking_keys(probes, "person", "decoy"), blocks, ["key"], "inner")
        .groupBy("person", "decoy", "head.account_id")
        .agg(F.max(rank_key).alias("fit"))
        .select("person", "decoy", "account_id", "fit.*")
    )


def _select_best_matches(candidates: DataFrame, model: DataFrame) -> DataFrame:
    """Return the number of top-scoring accounts per probe, and the one with the lowest id."""
    score_groups = (
        join_lookup(candidates, model, ["pattern"])
        .groupBy("person", "decoy", "probability", "traits")
        .agg(
            F.sum("size").alias("tied"),
            F.min(F.struct("account_id", "handle")).alias("least"),
        )
    )
    return (
        score_groups.groupBy("person", "decoy")
        .agg(F.max(F.struct("probability", "traits", "tied", "least")).alias("best"))
        .select("person", "decoy", "best.probability", "best.tied", "best.least.*")
    )


def _fit_match_probabilities(candidates: DataFrame) -> DataFrame:
    """Estimate the match ``probability`` per pattern from single-account blocks.

    The probability is the fraction of real candidates not explained by chance. Chance matches use
    the upper bound of their 95% confidence interval, to avoid overconfidence in rare patterns.
    """
    real = F.count_if(~F.col("decoy"))
    decoys = F.count_if("decoy")
    chance_upper_bound = decoys + 2 * F.sqrt(decoys) + 3
    singletons = candidates.filter("size = 1")
    return singletons.groupBy("pattern").agg(
        real.alias("real_candidates"),
        decoys.alias("decoy_candidates"),
        F.greatest(1 - F.try_divide(chance_upper_bound, real), F.lit(0.0)).alias(
            "probability"
        ),
    )


def _evaluate_matches(best_matches: DataFrame, is_match: Column) -> DataFrame:
    real = F.count_if(is_match & ~F.col("decoy"))
    decoys = F.count_if(is_match & F.col("decoy"))
    return best_matches.agg(
        real.alias("matched_people"),
        decoys.alias("matched_decoys"),
        F.try_divide(decoys, real).alias("false_match_rate"),
    )


def person_account_matching(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Match study staff to existing accounts despite changed addresses and spelling variations.

    Returns one row per person: SAME_ADDRESS for an exact address match, LIKELY_MATCH if a single
    best candidate has a probability of at least ``threshold``, AMBIGUOUS if several such candidates
    tie, otherwise NO_ACCOUNT. For ties, no account is assigned, ``candidate_count`` is the number
    of tied accounts, and the handle comes from the lowest account id. Accounts with an exact address
    match are excluded as candidates for other people. Overwrites the ``model`` and ``quality``
    tables; the latter holds the false match rate estimated on the holdout set.
    """
    output = resolve_output_folder(spark, output)
    handles = materialize(_account_handles(read_table(spark, source, "user_accounts")))
    people = materialize(
        repartition_evenly(
            _match_people_by_address(
                read_table(spark, source, "study_persons"), handles
            )
        )
    )
    is_exact = F.col("own_account_id").isNotNull()
    unmatched = repartition_evenly(_unmatched_handles(handles, people))
    candidates = materialize(
        _candidates(_build_match_probes(people.filter(~is_exact)), unmatched)
    )

    is_holdout = F.pmod(F.hash("person"), F.lit(_HOLDOUT_MODULUS)) == 0
    model = write_table(
        _fit_match_probabilities(candidates.filter(~is_holdout)), f"{output}/model"
    )
    best_matches = _select_best_matches(candidates, model)
    meets_threshold = F.col("probability") >= threshold
    is_likely = meets_threshold & (F.col("tied") == 1)
    write_table(
        _evaluate_matches(best_matches.filter(is_holdout), is_likely),
        f"{output}/quality",
    )

    decision = (
        F.when(is_exact, "SAME_ADDRESS")
        .when(is_likely, "LIKELY_MATCH")
        .when(meets_threshold, "AMBIGUOUS")
        .otherwise("NO_ACCOUNT")
    )
    probability = F.zeroifnull(F.col("probability") / F.col("tied"))
    return people.join(best_matches.filter("NOT decoy"), "person", "left").select(
        "person",
        "first_name",
        "last_name",
        decision.alias("decision"),
        F.coalesce("own_account_id", F.when(is_likely, F.col("account_id"))).alias(
            "account_id"
        ),
        F.when(is_exact, F.col("address"))
        .otherwise(F.col("handle"))
        .alias("closest_handle"),
        F.when(is_exact, 1).otherwise(F.zeroifnull("tied")).alias("candidate_count"),
        F.when(is_exact, 1.0).otherwise(probability).alias("match_probability"),
    )
