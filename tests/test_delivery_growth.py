"""Test that data movement and query plans do not grow with delivery history. Data is synthetic."""

import random
import re

import pytest

from tests.support import collect_sorted_tuples
from tests.test_delivery import make_fake_cdms, make_import_row
from tests.test_import_order import make_pace, assign_waves_reference
from trialsync.operators import dependencies
from trialsync.plans.creation import delivery
from trialsync.plans.creation.delivery import Delivery
from trialsync.session import GROUP_ROWS_SETTING
from trialsync.sources.tables import read_table
from trialsync.storage.versioned import AppendLog


@pytest.fixture
def chained(spark, source, output):
    """Return a delivery job with six imports for one user, each dependent on the previous one."""
    rows = [
        make_import_row(n, n, "S", user_name="u", title=f"title{n}") for n in range(6)
    ]
    source.add("import_rows", rows)
    job = Delivery(spark, output)
    job.outbox.add_import_rows(read_table(spark, source.path, "import_rows"))
    return job


@pytest.fixture
def plans_given_to(monkeypatch, capsys):
    """Provide a helper that patches a function to capture the query plan of each input DataFrame."""

    def capture_plans(module, name, mode="simple", run=False):
        plans, original = [], getattr(module, name)

        def wrapper(df, *args):
            if run:
                df.collect()
            df.explain(mode)
            plans.append(capsys.readouterr().out)
            return original(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return plans

    return capture_plans


@pytest.mark.parametrize("most_links", [0, 1000])
def test_commits_do_not_broadcast_response_log(
    chained, plans_given_to, monkeypatch, most_links
):
    monkeypatch.setattr(delivery, "_MAX_BROADCAST_LINKS", most_links, raising=False)
    plans = plans_given_to(delivery, "map_calls")
    assert chained.send_imports(make_fake_cdms(title4=(503, "")), make_pace(2, 2))
    assert len(plans) == 3
    assert not any(
        "settled#" in plan.partition("BroadcastExchange")[2] for plan in plans
    )
    assert collect_sorted_tuples(chained.answers(), "source_id", "settled") == [
        (n, n < 4) for n in range(5)
    ]


def test_commit_scans_only_band_partitions_for_its_waves(
    spark, source, output, plans_given_to
):
    rows = [make_import_row(n, n, "S", user_name="u") for n in range(14)]
    null_key_rows = [make_import_row(n, n, None, user_name=None) for n in range(20, 25)]
    source.add("import_rows", [*rows, rows[3], *null_key_rows])
    job = Delivery(spark, output)
    job.outbox.add_import_rows(read_table(spark, source.path, "import_rows"))
    plans = plans_given_to(delivery, "map_calls", "formatted")
    for _ in range(2):
        assert job.send_imports(make_fake_cdms(), make_pace(2, 4))
    filter_pattern = r"PartitionFilters: .*band\S+ >= (\d+)\), \(band\S+ <= (\d+)"
    band_ranges = [
        {"-".join(bounds) for bounds in re.findall(filter_pattern, plan)}
        for plan in plans
    ]
    assert band_ranges == [{"0-0"}, {"0-0"}, {"1-1"}, {"1-1"}, {"1-2"}, {"2-2"}]
    sent_ids = [
        response.source_id for response in job.answers().orderBy("call_id").collect()
    ]
    assert sorted(sent_ids[:6]) == [0, *range(20, 25)] and sent_ids[6:] == [
        *range(1, 14)
    ]


def test_waves_blocked_by_pending_wave_create_no_commits(spark, chained, output):
    assert chained.send_imports(make_fake_cdms(title1=(503, "")), make_pace(2, 1))
    assert len(AppendLog(spark, f"{output}/calls").committed()) == 2
    assert chained.send_imports(make_fake_cdms(), make_pace())
    responses = chained.answers().orderBy("call_id").collect()
    assert [response.source_id for response in responses] == [0, 1, 1, 2, 3, 4, 5]


def test_planning_shuffles_requests_once(chained, configure, plans_given_to):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chained.send_imports(make_fake_cdms(title2=(503, "")), make_pace())
    plans = plans_given_to(delivery, "stage", "formatted")
    chained.send_imports(make_fake_cdms(), make_pace())
    assert len(re.findall(r"\) Exchange\nInput .*\brequest#", "".join(plans))) == 1
    assert collect_sorted_tuples(chained.status(), "outcome") == [("DELIVERED",)] * 6


def test_wave_assignment_does_not_compound_size_estimates(
    spark, configure, plans_given_to
):
    configure({GROUP_ROWS_SETTING: "70"})
    plans = plans_given_to(dependencies, "materialize", "cost")
    rng = random.Random(3)
    key_accesses = [(n // 2, rng.randrange(20)) for n in range(300)]
    df = spark.createDataFrame(key_accesses, "position long, key long")
    waves_df = dependencies.assign_waves(df, ["key"])
    assert collect_sorted_tuples(
        waves_df, "position", "wave"
    ) == assign_waves_reference(key_accesses)
    size_exponents = [
        max(map(int, re.findall(r"E\+(\d+) B", plan)), default=0) for plan in plans
    ]
    arrow_exponents = [
        exponent
        for exponent, plan in zip(size_exponents, plans)
        if "FlatMapGroupsInArrow" in plan
    ]
    assert len(arrow_exponents) > 2 and arrow_exponents[-1] <= arrow_exponents[1] + 1


def test_wave_assignment_does_not_broadcast_paths(spark, configure, plans_given_to):
    configure({GROUP_ROWS_SETTING: "100"})
    plans = plans_given_to(dependencies, "materialize", run=True)
    chain = [(n, n + step) for n in range(150) for step in (0, 1)]
    df = spark.createDataFrame(chain, "position long, key long")
    assert collect_sorted_tuples(
        dependencies.assign_waves(df, ["key"]), "position", "wave"
    ) == assign_waves_reference(chain)
    join_plans = [plan for plan in plans if "_key_hash" in plan]
    assert join_plans and not any("Broadcast" in plan for plan in join_plans)


def test_reports_do_not_broadcast_response_log(chained, capsys):
    chained.send_imports(make_fake_cdms(title2=(503, "")), make_pace())
    for report_df, expected_count in [
        (chained.pending(chained.outbox.imports()), 4),
        (chained.status(), 6),
    ]:
        assert len(report_df.collect()) == expected_count
        report_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
