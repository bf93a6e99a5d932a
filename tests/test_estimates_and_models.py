"""Test estimates against exact counts and models against held-out rows. All people are synthetic."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.ml import PipelineModel

from tests.awkward import T0, make_pending_study
from tests.brute_force import trim
from tests.support import (
    Source,
    collect_dicts,
    collect_sorted_tuples,
    read_parquet_output,
)
from trialsync.plans.accounts.matching import person_account_matching
from trialsync.plans.accounts.roster import (
    approx_existing_user_screen,
    approx_roster_overlap,
)
from trialsync.plans.persons.estimates import approx_landing_lag, approx_study_headcount
from trialsync.plans.runs.duration import least_squares
from trialsync.plans.studies.class_model import fit_class_model, study_class_model
from trialsync.plans.studies.sync import study_sync
from trialsync.specs import load_sql


def test_headcount_estimates_are_within_tolerance(spark, any_source):
    emails_by_study = defaultdict(list)
    for row in any_source.rows("study_persons"):
        emails_by_study[row["study__clin"]].append(trim(row["email__clin"]).lower())
    result = approx_study_headcount(spark, any_source.path).collect()
    assert sorted(row.study__clin for row in result) == sorted(
        set(emails_by_study) - {None}
    )
    for study, row_count, estimate in result:
        exact_count = len(set(emails_by_study[study]) - {""})
        assert row_count == len(emails_by_study[study])
        assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_lag_quantiles_are_within_rank_tolerance(spark, any_source):
    lags_by_month = defaultdict(list)
    for row in any_source.sql(load_sql("timed_changes")):
        lag = (row["landed_at"] - row["modified_at"]).total_seconds()
        lags_by_month[row["landed_at"].date().replace(day=1)].append(lag)
    result = approx_landing_lag(spark, any_source.path).collect()
    assert sorted(row.landed_month for row in result) == sorted(lags_by_month)
    for month, count, *estimates, max_lag in result:
        sorted_lags = sorted(lags_by_month[month])
        assert (count, max_lag) == (len(sorted_lags), sorted_lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            low = math.floor((quantile - 0.001) * count)
            high = math.ceil((quantile + 0.001) * count)
            assert (
                sorted_lags[max(low - 1, 0)]
                <= estimate
                <= sorted_lags[min(high, count - 1)]
            )


def test_roster_overlap_is_within_tolerance_in_sketch_estimation_mode(spark, source):
    logins = [("ctms", f"U{n}@x@Big.example") for n in range(90_000)]
    logins += [("cdms", f" u{n}@x@big.example") for n in range(60_000, 120_000)]
    logins += [
        ("cdms", "smith"),
        ("cdms", "Smith\xa0"),
        ("cdms", None),
        ("ctms", " "),
        ("other", "a@b"),
    ]
    accounts = (
        {"source_system": system, "user_name__v": name} for system, name in logins
    )
    source.add(
        "user_accounts",
        [{"account_id": n, **account} for n, account in enumerate(accounts)],
    )
    no_domain_row, (domain, accounts, *estimates) = collect_sorted_tuples(
        approx_roster_overlap(spark, source.path)
    )
    assert no_domain_row == ("", 2, 0, 1, 0)
    assert (domain, accounts) == ("big.example", 150_000)
    assert estimates == pytest.approx([90_000, 60_000, 30_000], rel=0.04)


def test_user_screen_has_no_false_negatives_and_summary_is_reusable(
    spark, any_source, tmp_path, output
):
    logins = {trim(row["user_name__v"]) for row in any_source.rows("user_accounts")}
    user_counts = Counter(
        trim(row["user_name"]) for row in any_source.rows("import_rows")
    )
    result = collect_sorted_tuples(
        approx_existing_user_screen(spark, any_source.path, output)
    )
    assert {name: row_count for name, row_count, _ in result} == user_counts
    flagged = {name for name, _, may_exist in result if may_exist}
    assert flagged >= logins & set(user_counts)
    assert len(flagged - logins) <= 0.01 * len(set(user_counts) - logins) + 5

    without_accounts = Source(tmp_path / "later")
    without_accounts.add("import_rows", any_source.rows("import_rows"))
    rerun_df = approx_existing_user_screen(
        spark, without_accounts.path, output, reuse_summary=True
    )
    assert collect_sorted_tuples(rerun_df) == result


@pytest.mark.parametrize("second", ["7", "2 * id", "id % 3"])
def test_least_squares_fits_exactly_with_constant_or_collinear_predictors(
    spark, second
):
    df = spark.range(50).selectExpr(
        "id AS a", f"{second} AS b", "5 + 3 * a - 2 * b AS y"
    )
    intercept, weights = least_squares(df, ["a", "b"], "y")
    for a, b, y in df.collect():
        assert intercept + a * weights["a"] + b * weights["b"] == pytest.approx(
            y, abs=1e-8
        )


def test_class_model_meets_auc_threshold_on_held_out_studies(spark, generated, output):
    result = collect_dicts(study_class_model(spark, generated.path, output))
    studies_by_id = {
        row["id"]: row for row in generated.sql(load_sql("classified_studies"))
    }
    assert sorted(row["id"] for row in result) == sorted(studies_by_id)
    scores = defaultdict(list)
    for row in result:
        study = studies_by_id[row["id"]]
        split = "TRAIN" if (study["modified_date__v"] or "9") < "2025-07-01" else "TEST"
        assert row["study_class"] == study["study_class"]
        assert row["data_split"] == (split if study["study_class"] else "UNLABELLED")
        assert 0 <= row["irt_probability"] <= 1
        scores[row["data_split"], row["study_class"]].append(row["irt_probability"])
    positives = scores["TEST", "IRT study"]
    negatives = scores["TEST", "Non IRT study"]
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    assert auc >= 0.8
    (metrics,) = read_parquet_output(f"{output}/quality")
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert PipelineModel.load(f"{output}/model").stages


def test_class_model_works_after_sync_in_same_session(spark, generated):
    study_sync(spark, generated.path)
    assert (
        study_class_model(spark, generated.path).filter("irt_probability > 0.5").count()
    )


def test_class_model_learns_from_rare_terms(spark):
    rows = [(float(n % 2), ["study", f"drug{n % 300}"]) for n in range(1200)]
    train_df = spark.createDataFrame(rows, "label double, terms array<string>")
    correct_df = (
        fit_class_model(train_df).transform(train_df).filter("prediction = label")
    )
    # Allow for a few feature hash collisions between terms from different classes.
    assert correct_df.count() > 0.97 * len(rows)


def test_probability_defaults_to_half_without_both_training_classes(spark, source):
    source.add(
        "ctms_studies",
        [
            make_pending_study("A", "2024"),
            make_pending_study("B", None, ["Teshmarind"]),
        ],
    )
    result_df = study_class_model(spark, source.path)
    assert collect_sorted_tuples(result_df, "data_split", "irt_probability") == [
        ("TEST", 0.5),
        ("TRAIN", 0.5),
    ]


def test_matching_links_changed_emails_but_not_different_people_with_same_name(
    spark, source, output
):
    rng = random.Random(0)
    surnames = ["".join(rng.sample("abdefglmnoprsu", 7)) for _ in range(150)]
    people, accounts, expected = [], [], {}
    for n in range(1200):
        surname = rng.choice(surnames)
        initial = rng.choice("abd")
        domain = f"@site{rng.randrange(9)}.example"
        email = f"{initial}.{surname}{n}{domain}"
        decision, login = [
            ("SAME_ADDRESS", email.upper()),
            ("LIKELY_MATCH", f"{initial}.{surname}{n}.2{domain}"),
            (
                "LIKELY_MATCH",
                f"{initial}_{surname.replace('l', 'll')}{n}@elsewhere.example",
            ),
            ("LIKELY_MATCH", f"{initial}.{rng.choice(surnames)}ova{n}{domain}"),
            ("NO_ACCOUNT", None),
        ][n % 5]
        person = {
            "email__clin": email,
            "last_name__v": surname.replace("a", "ä").title(),
        }
        people.append({"change_id": n, "id": str(n), "landed_at": T0, **person})
        accounts.append(
            {"account_id": n, "source_system": "cdms", "user_name__v": login}
        )
        expected[email] = (decision, n if login else None)
    extra_logins = [
        "z.twin7@old.example",
        "z_twin7@older.example",
        "y.owner8@site1.example",
    ]
    accounts += [
        {"account_id": -n, "user_name__v": login}
        for n, login in enumerate(extra_logins, 1)
    ]
    edge_cases = {
        "z.twin7@site1.example": ("AMBIGUOUS", None),
        "y.owner8@site1.example": ("SAME_ADDRESS", -3),
        "y.owner8@site2.example": ("NO_ACCOUNT", None),
    }
    people += [
        {**people[0], "email__clin": email, "last_name__v": None}
        for email in edge_cases
    ]
    expected |= edge_cases
    source.add("study_persons", people * 2)
    source.add("user_accounts", accounts)

    result = person_account_matching(spark, source.path, output).collect()
    assert len(result) == len(expected)
    assert {row.person: (row.decision, row.account_id) for row in result} == expected
    (ambiguous_row,) = (row for row in result if row.decision == "AMBIGUOUS")
    assert (ambiguous_row.candidate_count, ambiguous_row.closest_handle) == (
        2,
        extra_logins[1],
    )
    (metrics,) = read_parquet_output(f"{output}/quality")
    assert metrics["matched_people"] > 100 and metrics["false_match_rate"] < 0.05
    assert read_parquet_output(f"{output}/model")


def test_matching_is_independent_of_partition_count(spark, generated, configure):
    baseline = collect_sorted_tuples(person_account_matching(spark, generated.path))
    configure({"spark.sql.shuffle.partitions": "150"})
    assert (
        collect_sorted_tuples(person_account_matching(spark, generated.path))
        == baseline
    )


def test_matching_returns_one_decision_per_email(spark, any_source):
    result = person_account_matching(spark, any_source.path).collect()
    emails = {
        trim(row["email__clin"]).lower() for row in any_source.rows("study_persons")
    } - {""}
    accounts = any_source.rows("user_accounts")
    handles = {
        trim(a[column]).lower()
        for a in accounts
        for column in ("user_name__v", "user_email__v")
    }
    decisions = {row.person: row.decision for row in result}
    assert len(decisions) == len(result) and emails <= set(decisions)
    exact_matches = {
        p for p, decision in decisions.items() if decision == "SAME_ADDRESS"
    }
    assert exact_matches == emails & handles
