"""Sending creation requests and user imports to CDMS."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.operators.dependencies import assign_waves
from trialsync.operators.joins import join_lookup
from trialsync.operators.parallel import run_in_parallel
from trialsync.operators.remote_calls import map_calls, wave_row_id
from trialsync.plans.creation.outbox import CALL_KEY, ENDPOINTS, GRANTEE_KEY, Outbox
from trialsync.plans.creation.requests import read_requests
from trialsync.plans.creation.sending import (
    MAX_CONCURRENT_SUBJECTS,
    UNANSWERED_OUTCOMES,
    RateLimits,
    send_calls,
)
from trialsync.sources.remote import Client, HttpClient
from trialsync.sources.tables import read_table
from trialsync.storage.files import write_table
from trialsync.storage.versioned import AppendLog
from trialsync.storage.workspace import stage

_RESPONSE_SCHEMA = """
    call_kind string, subject string, source_id bigint, study_master_name string,
    http_status int, body string, called_at timestamp_ntz, outcome string, settled boolean,
    found boolean, batch_no int, position string, wave int
"""
_LOG_SCHEMA = f"{_RESPONSE_SCHEMA}, call_id bigint"

# The calls in a wave are hashed into this many buckets; each commit covers a range of them.
_HASH_BUCKETS = 1 << 30

# Maximum number of dependency edges (about 100 bytes each) to broadcast per commit.
_MAX_BROADCAST_LINKS = 100_000


class _Commit(NamedTuple):
    """A batch of calls selected by the ``share`` filter, with about ``links`` dependency edges."""

    share: Column
    n_tasks: int
    first_wave: int
    links: int


def schedule_imports(imports: DataFrame) -> DataFrame:
    """Add each import's ``wave`` and the ``predecessors`` that must be settled before it."""
    waves = assign_waves(imports.select("position", F.inline("grants")), GRANTEE_KEY)
    return imports.drop("grants").join(waves, "position", "left").fillna({"wave": 1})


class Delivery:
    """Delivers calls from an output folder's ``outbox`` and logs all responses to ``calls``.

    A call is settled once it receives a definitive response. If ``repeat_doubtful`` is true, calls
    that hit a busy server, a network error or a malformed response are retried on the next run and
    block dependent imports. Otherwise, any response settles a creation or an import, and only
    lookups are retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        endpoints: Mapping[str, str] = ENDPOINTS,
        repeat_doubtful: bool = True,
    ):
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "turn spark.speculation off: it would send requests twice"
            )
        self.output = output
        self.outbox = Outbox(spark, f"{output}/outbox", endpoints)
        self._log = AppendLog(spark, f"{output}/calls")
        self._repeat_doubtful = repeat_doubtful

    def answers(self) -> DataFrame:
        """Return all logged attempts. Among dependent calls, a higher id means a later call."""
        return self._log.read(_LOG_SCHEMA)

    def pending(self, calls: DataFrame) -> DataFrame:
        """Return the unsettled calls. The log keeps growing, so it is never broadcast."""
        return calls.join(
            self.answers().filter("settled").hint("merge"), CALL_KEY, "left_anti"
        )

    def send(self, connect: Callable[[], Client], limits: RateLimits) -> None:
        """Send pending calls: studies first, then user imports for verified studies.

        Responses are committed within about ``wave_seconds``. If the session is rejected, the run
        stops and leaves that call pending. After an executor failure, its calls since the last
        commit are replayed in the same order with the same idempotency keys.
        """
        if self.send_studies(connect, limits):
            self.send_imports(connect, limits)

    def send_studies(self, connect: Callable[[], Client], limits: RateLimits) -> bool:
        """Create and verify pending studies. Return False if the session expired."""
        calls = self.pending(self.outbox.study_calls()).withColumn("wave", F.lit(1))
        return self._send(calls, connect, limits)

    def send_imports(
        self,
        connect: Callable[[], Client],
        limits: RateLimits,
        schedule: DataFrame | None = None,
        studies: DataFrame | None = None,
    ) -> bool:
        """Send pending imports in dependency order, skipping those for unverified studies.

        Callers may pass precomputed results of :func:`schedule_imports` and :meth:`studies`. A
        schedule of all imports is only valid on the first run: on later runs, a settled import in
        the middle of a chain would hide a pending predecessor from downstream imports.
        """
        imports = self.outbox.imports()
        # Request payloads dominate the data size, so join them only after scheduling is complete.
        calls = stage(
            self.pending(imports.select(*CALL_KEY, "position", "studies", "grants"))
        )
        studies = self.studies() if studies is None else studies
        unverified = studies.filter("outcome != 'VERIFIED'").select("study_master_name")
        required_studies = calls.select(
            "subject", F.explode("studies").alias("study_master_name")
        )
        blocked = join_lookup(
            required_studies, unverified, unverified.columns, "left_semi"
        )
        if schedule is not None and not self._log.committed():
            return self._send(
                schedule.join(blocked, "subject", "left_anti"), connect, limits
            )
        eligible = schedule_imports(calls).join(blocked, "subject", "left_anti")
        scheduled = eligible.select("subject", "wave", "predecessors").dropDuplicates(
            ["subject"]
        )
        return self._send(
            imports.join(scheduled.hint("merge"), "subject"), connect, limits
        )

    def studies(self) -> DataFrame:
        """Return each recorded study with its request's source and its latest ``outcome``.

        The outcome is PENDING until the creation is settled and the lookup has a response. It is
        then VERIFIED if the lookup found the study, regardless of the creation result, and the
        failure reason otherwise.
        """
        key = "study_master_name"
        is_lookup = F.col("call_kind") == "verify"
        responded = (F.col("call_kind") != "import") & ~F.col("outcome").isin(
            *UNANSWERED_OUTCOMES
        )

        def get_latest(value: Column, condition: Column) -> Column:
            return F.max_by(value, F.when(condition, F.col("call_id")))

        found = get_latest(F.col("found"), is_lookup)
        accepted = get_latest(
            F.col("http_status").eqNullSafe(200), ~is_lookup & F.col("settled")
        )
        outcome = (
            F.when(found.isNull() | accepted.isNull(), "PENDING")
            .when(found, "VERIFIED")
            .when(accepted, rules.CREATED_NOT_FOUND)
            .otherwise(rules.REQUEST_FAILED)
        )
        responses = self.answers().filter(responded)
        requests = self.outbox.study_calls().filter("call_kind = 'create'")
        outcomes = responses.groupBy(key).agg(outcome.alias("outcome"))
        return requests.join(outcomes.hint("merge"), key, "left").select(
            key,
            F.col("source_id").alias("file_id"),
            F.col("item_no").alias("row_no"),
            F.get_json_object("request", "$.external_id").alias("external_id"),
            F.coalesce("outcome", F.lit("PENDING")).alias("outcome"),
        )

    def status(self) -> DataFrame:
        """Return each outbox call's attempt count and latest response; WAITING if not attempted."""
        latest = F.max_by(F.struct("http_status", "body", "outcome"), "call_id").alias(
            "last"
        )
        responses = (
            self.answers()
            .groupBy(*CALL_KEY)
            .agg(F.count("*").alias("attempts"), latest)
        )
        return (
            self.outbox.calls()
            .join(responses.hint("merge"), CALL_KEY, "left")
            .select(
                "call_kind",
                "source_id",
                "item_no",
                "study_master_name",
                "attempts",
                "last.*",
            )
            .fillna({"attempts": 0, "outcome": "WAITING"})
        )

    def publish(self) -> None:
        """Overwrite the ``create_calls`` and ``import_calls`` tables used for reconciliation."""
        sent = self.answers().filter("outcome != 'NOT_SENT'")
        study_calls = sent.filter("call_kind != 'import'").withColumnRenamed(
            "source_id", "file_id"
        )
        write_table(study_calls, f"{self.output}/create_calls.parquet")
        import_calls = sent.dropna(subset="batch_no").withColumnRenamed(
            "source_id", "upload_id"
        )
        write_table(import_calls, f"{self.output}/import_calls.parquet")

    def _send(
        self, calls: DataFrame, connect: Callable[[], Client], limits: RateLimits
    ) -> bool:
        bucket = F.pmod(F.xxhash64("subject"), F.lit(_HASH_BUCKETS))
        calls = calls.drop("row_ids", "studies", "grants").withColumn("lot", bucket)
        calls = calls.withColumn("band", _wave_bucket(F.col("wave")))
        # Partition by band and sort so each commit can prune partitions and skip row groups.
        calls = stage(calls.sortWithinPartitions("band", "wave", "lot"), ["band"])
        n_edges = (
            F.array_size("predecessors")
            if "predecessors" in calls.columns
            else F.lit(0)
        )
        wave_stats = calls.groupBy("wave").agg(
            F.count("*"), F.zeroifnull(F.sum(n_edges))
        )
        last_settled_wave = 0
        for commit in _plan_commits(
            wave_stats.orderBy("wave").toLocalIterator(), limits
        ):
            # Each call depends on one in the previous wave, so a wave with no settled calls
            # blocks all later waves.
            if commit.first_wave > last_settled_wave + 1:
                break
            version = self._log.next_version()
            observation = Observation()
            partitioned_calls = (
                self._with_awaited(calls.filter(commit.share).drop("band"), commit)
                .repartition(commit.n_tasks, "subject")
                .sortWithinPartitions(
                    "wave", "position", "source_id", "item_no", *CALL_KEY[::-1]
                )
            )
            task_connections = limits.connections // commit.n_tasks
            send_fn = partial(
                send_calls, connect, limits, task_connections, self._repeat_doubtful
            )
            expired_count = F.count_if(F.col("outcome") == "SESSION_EXPIRED").alias(
                "expired"
            )
            settled_wave = F.max(F.when(F.col("settled"), F.col("wave"))).alias(
                "settled_wave"
            )
            responses = (
                map_calls(partitioned_calls, send_fn, _RESPONSE_SCHEMA)
                .withColumn("call_id", wave_row_id(version))
                .observe(observation, expired_count, settled_wave)
            )
            self._log.append(responses, version)
            if observation.get["expired"]:
                return False
            last_settled_wave = observation.get["settled_wave"] or last_settled_wave
        return True

    def _with_awaited(self, calls: DataFrame, commit: _Commit) -> DataFrame:
        """Add ``awaited``, the predecessors not yet settled by a committed response.

        The log grows with every commit, so it is joined to this commit's dependency edges to
        retrieve only the responses they reference.
        """
        if not commit.links:
            return calls
        edges = calls.select("subject", F.explode("predecessors").alias("position"))
        edges = edges.hint(
            "broadcast" if commit.links <= _MAX_BROADCAST_LINKS else "merge"
        )
        settled = (
            self.answers()
            .filter("settled")
            .select("position")
            .join(edges, "position")
            .repartition(commit.n_tasks, "subject")
            .groupBy("subject")
            .agg(F.collect_set("position").alias("settled"))
        )
        pending_predecessors = F.array_except(
            "predecessors", F.coalesce("settled", F.array())
        )
        return (
            calls.repartition(commit.n_tasks, "subject")
            .join(settled.hint("merge"), "subject", "left")
            .withColumn("awaited", pending_predecessors)
            .drop("predecessors", "settled")
        )


def _wave_bucket(wave: Column) -> Column:
    """Bucket waves on a log scale (1, 2-10, 11-100, ...) to limit partitions for long chains."""
    return F.ceil(F.log10(wave))


def _in_wave_range(first: int, last: int) -> Column:
    partition_filter = F.col("band").between(
        _wave_bucket(F.lit(first)), _wave_bucket(F.lit(last))
    )
    return partition_filter & F.col("wave").between(first, last)


def _plan_commits(
    wave_stats: Iterable[tuple[int, int, int]], limits: RateLimits
) -> Iterator[_Commit]:
    """Yield commits in order, given each wave's number, call count and dependency edge count.

    A large wave uses one or more commits, with one task per connection. Consecutive small waves are
    batched into one task with all connections, to avoid a Spark job per wave in a long chain.
    """
    max_calls = limits.calls_per_commit()
    batch_start, batch_size, batch_edges = None, 0, 0
    for wave, n_calls, n_edges in wave_stats:
        is_large = n_calls > min(MAX_CONCURRENT_SUBJECTS, max_calls)
        if batch_size and (is_large or batch_size + n_calls > max_calls):
            yield _Commit(
                _in_wave_range(batch_start, wave - 1), 1, batch_start, batch_edges
            )
            batch_size = batch_edges = 0
        if is_large:
            n_commits = math.ceil(n_calls / max_calls)
            step = math.ceil(_HASH_BUCKETS / n_commits)
            for start in range(0, _HASH_BUCKETS, step):
                predicate = _in_wave_range(wave, wave) & F.col("lot").between(
                    start, start + step - 1
                )
                yield _Commit(
                    predicate, limits.connections, wave, math.ceil(n_edges / n_commits)
                )
        else:
            batch_start = batch_start if batch_size else wave
            batch_size = batch_size + n_calls
            batch_edges += n_edges
    if batch_size:
        yield _Commit(_in_wave_range(batch_start, wave), 1, batch_start, batch_edges)


def deliver_source(
    spark: SparkSession,
    source: str,
    delivery: Delivery,
    send: Callable[[], None],
    organization: str = rules.SPONSOR,
) -> DataFrame:
    """Enqueue a source's study requests and import rows, run ``send``, and return their status."""

    def enqueue_studies() -> DataFrame:
        requests = read_requests(spark, source, organization).filter(
            "decision = 'REQUEST'"
        )
        return delivery.outbox.add_studies(
            requests, read_table(spark, source, "cdms_studies")
        )

    def enqueue_imports() -> None:
        delivery.outbox.add_import_rows(read_table(spark, source, "import_rows"))

    skipped, _ = run_in_parallel(spark, [enqueue_studies, enqueue_imports])
    send()
    skipped = skipped.withColumns({"call_kind": F.lit("create"), "attempts": F.lit(0)})
    return delivery.status().drop("body").unionByName(skipped, allowMissingColumns=True)


def cdms_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    base_url: str,
    session_file: str,
    endpoints: Mapping[str, str] = ENDPOINTS,
    organization: str = rules.SPONSOR,
    calls_per_second: float = RateLimits.calls_per_second,
    connections: int = RateLimits.connections,
    verify_after_seconds: float = RateLimits.verify_after_seconds,
    wave_seconds: float = RateLimits.wave_seconds,
) -> DataFrame:
    """Send creation requests and user imports to CDMS with rate limiting, and log the responses.

    Across all runs, each study name is created once and each row imported once. Requests marked
    REGISTERED (already exists) or SAME_NAME (duplicate) are reported but not sent. Unlike
    ``cdms_provisioning``, this job does not validate import rows. If the session expires, renew
    ``session_file`` and rerun. All responses are logged to ``calls``; study creation responses are
    published as ``create_calls.parquet`` for reconciliation.
    """
    delivery = Delivery(spark, output, endpoints)
    limits = RateLimits(
        calls_per_second, connections, verify_after_seconds, wave_seconds
    )
    send = partial(delivery.send, partial(HttpClient, base_url, session_file), limits)
    report = deliver_source(spark, source, delivery, send, organization)
    delivery.publish()
    return report
