"""Outbox of CDMS API calls, each persisted before its first attempt.

Recorded calls are immutable. A retry sends the same content with the same idempotency key, and
late-arriving data goes into new calls. On a concurrent write conflict, a run deduplicates against
the log again, so overlapping runs never record a study or row twice.

CDMS accumulates sites across a user's imports to a study, but role and access are last-write-wins.
Each import therefore has a ``position`` in the global order and lists the ``grants`` it makes.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.sort_keys import integer_sort_key
from trialsync.functions.text import tidy
from trialsync.operators.joins import join_lookup
from trialsync.operators.payloads import (
    csv_body,
    json_body,
    assign_batch_numbers,
    parse_payload_users,
    template_text,
)
from trialsync.operators.rows import compute_once, latest
from trialsync.operators.running import GroupOrder
from trialsync.plans.creation.reconcile import mark_registered
from trialsync.plans.creation.requests import request_body
from trialsync.plans.templates.validate import file_order
from trialsync.storage.files import empty_dataframe
from trialsync.storage.versioned import AppendLog
from trialsync.storage.workspace import stage

# The path for each kind of call, relative to the API's base URL.
ENDPOINTS = {"create": "/create_study", "verify": "/study_masters", "import": "/users"}

# A call is keyed by its kind and a hash of its subject: a study's name, or an import's rows.
CALL_KEY = ["call_kind", "subject"]

# ``source_id`` and ``item_no`` identify the list and record, or the upload and first row, if any.
_SCHEMA = """
    call_kind string, subject string, source_id bigint, item_no bigint, study_master_name string,
    path string, content_type string, request string, row_ids array<bigint>, studies array<string>,
    batch_no int, position string, grants array<struct<
        user_name: string, study: string, row_id: bigint, study_role: string, study_access: string>>
"""
GRANTEE_KEY = ["user_name", "study"]
_STUDY_NAME_COLUMN = "study_master_name"
_OVERWRITTEN_COLUMNS = ["study_role", "study_access"]
_JSON, _CSV = "application/json", "text/csv"


class Outbox:
    """Folder-backed store of calls. Studies and imports may be recorded concurrently."""

    def __init__(
        self, spark: SparkSession, path: str, endpoints: Mapping[str, str] = ENDPOINTS
    ):
        self._studies = AppendLog(spark, f"{path}/studies")
        self._imports = AppendLog(spark, f"{path}/imports")
        self._endpoints = endpoints

    def calls(self) -> DataFrame:
        """Return all recorded calls, whether or not they have been sent."""
        return self.study_calls().union(self.imports())

    def study_calls(self) -> DataFrame:
        """Return the study creation calls and their verification lookups."""
        return self._studies.read(_SCHEMA)

    def imports(self) -> DataFrame:
        """Return the user import calls."""
        return self._imports.read(_SCHEMA)

    def add_studies(self, requests: DataFrame, cdms_studies: DataFrame) -> DataFrame:
        """Record a create and a verify call for each new study name, using its first request.

        Returns the skipped requests with their ``outcome``: REGISTERED, or SAME_NAME for duplicates
        of a recorded name. ``file_id`` and ``row_no`` may be null for requests that do not come
        from a study list.
        """
        requests = requests.withColumnsRenamed(
            {"file_id": "source_id", "row_no": "item_no"}
        )
        requests = stage(mark_registered(requests, cdms_studies))
        self._studies.extend(partial(self._new_studies, requests), _SCHEMA)

        is_recorded = F.col("origin").eqNullSafe(_origin())
        outcome = F.when(F.col("in_registry"), "REGISTERED").otherwise("SAME_NAME")
        skipped = join_lookup(
            requests, _creation_calls(self.study_calls()), [_STUDY_NAME_COLUMN]
        ).filter(~is_recorded)
        return skipped.select(
            "source_id", "item_no", _STUDY_NAME_COLUMN, outcome.alias("outcome")
        )

    def add_import_rows(
        self,
        rows: DataFrame,
        batch_size: int = rules.IMPORT_BATCH_SIZE,
        as_csv: bool = False,
        order: GroupOrder | None = None,
    ) -> None:
        """Record import calls for the template rows not yet in the outbox, batched per upload.

        Pass a precomputed :func:`file_order` as ``order`` to avoid an extra scan of the rows.
        """
        order = order or file_order(rows)
        self._imports.extend(
            partial(self._new_batches, rows, order, batch_size, as_csv), _SCHEMA
        )

    def add_payloads(self, payloads: DataFrame, as_csv: bool = False) -> None:
        """Record an import call for each new JSON ``request``, to be sent in ``run_no`` order."""
        self._imports.extend(partial(self._new_payloads, payloads, as_csv), _SCHEMA)

    def _new_studies(self, requests: DataFrame, existing_calls: DataFrame) -> DataFrame:
        def build_call(kind: str, query: Column, body: Column) -> Column:
            path = F.concat(F.lit(self._endpoints[kind]), query).alias("path")
            return F.struct(F.lit(kind).alias("call_kind"), path, body.alias("request"))

        name_query = F.concat(
            F.lit(f"?{_STUDY_NAME_COLUMN}="), F.url_encode(_STUDY_NAME_COLUMN)
        )
        call_structs = build_call("create", F.lit(""), F.col("first.body")), build_call(
            "verify", name_query, F.lit(None)
        )
        return _to_outbox_rows(
            requests.filter("NOT in_registry")
            .groupBy(_STUDY_NAME_COLUMN)
            .agg(F.min(F.struct(_origin(), request_body())).alias("first"))
            .join(_creation_calls(existing_calls), _STUDY_NAME_COLUMN, "left_anti")
            .select(
                _STUDY_NAME_COLUMN, "first.origin.*", F.inline(F.array(*call_structs))
            ),
            subject=F.col(_STUDY_NAME_COLUMN),
        )

    def _new_batches(
        self,
        rows: DataFrame,
        order: GroupOrder,
        batch_size: int,
        as_csv: bool,
        existing_calls: DataFrame,
    ) -> DataFrame:
        existing_row_ids = existing_calls.select(F.explode("row_ids").alias("row_id"))
        new_rows = _apply_newer_grants(
            rows.join(existing_row_ids, "row_id", "left_anti"), existing_calls
        )
        grant = _grant(*map(F.col, [*GRANTEE_KEY, "row_id", *_OVERWRITTEN_COLUMNS]))
        batches = (
            assign_batch_numbers(new_rows, order, batch_size)
            .groupBy(F.col("upload_id").alias("source_id"), "batch_no")
            .agg(
                F.min("row_id").alias("item_no"),
                F.sort_array(F.collect_list("row_id")).alias("row_ids"),
                F.collect_set(tidy("study")).alias("studies"),
                F.collect_list(grant).alias("grants"),
                (csv_body if as_csv else json_body)("row_id").alias("request"),
            )
            .withColumn("position", integer_sort_key("item_no"))
        )
        return self._as_imports(
            batches, F.concat(F.to_json("row_ids"), "request"), as_csv
        )

    def _new_payloads(
        self, payloads: DataFrame, as_csv: bool, existing_calls: DataFrame
    ) -> DataFrame:
        hash_input = F.concat(integer_sort_key("run_no"), "payload")
        users = F.col("users")
        candidates = payloads.select(F.col("request").alias("payload"), "run_no")
        candidates = candidates.withColumn("subject", F.sha2(hash_input, 256))
        new_payloads = candidates.join(
            existing_calls, "subject", "left_anti"
        ).dropDuplicates(["subject"])

        def build_grant(user: Column) -> Column:
            values = [
                user[rules.TEMPLATE_COLUMNS[name]]
                for name in GRANTEE_KEY + _OVERWRITTEN_COLUMNS
            ]
            return _grant(*values[:2], F.lit(None).cast("bigint"), *values[2:])

        imports = compute_once(
            new_payloads, users=parse_payload_users("payload")
        ).withColumns(
            {
                "request": template_text(users) if as_csv else F.col("payload"),
                "studies": F.array_distinct(F.transform(users["Study"], tidy)),
                "grants": F.array_compact(F.transform(users, build_grant)),
                "position": F.concat(
                    F.lit("run "), integer_sort_key("run_no"), "subject"
                ),
            }
        )
        return self._as_imports(imports, hash_input, as_csv)

    def _as_imports(
        self, imports: DataFrame, subject: Column, as_csv: bool
    ) -> DataFrame:
        endpoint_columns = {
            "call_kind": F.lit("import"),
            "path": F.lit(self._endpoints["import"]),
        }
        return _to_outbox_rows(
            imports.withColumns(endpoint_columns), subject, _CSV if as_csv else _JSON
        )


def _to_outbox_rows(
    calls: DataFrame, subject: Column, content_type: str = _JSON
) -> DataFrame:
    metadata_columns = {
        "subject": F.sha2(subject, 256),
        "content_type": F.lit(content_type),
    }
    empty_outbox = empty_dataframe(calls.sparkSession, _SCHEMA)
    calls = empty_outbox.unionByName(
        calls.withColumns(metadata_columns), allowMissingColumns=True
    )
    return calls.select(*empty_outbox.columns)


def _origin() -> Column:
    return F.struct("source_id", "item_no").alias("origin")


def _creation_calls(calls: DataFrame) -> DataFrame:
    return calls.filter("call_kind = 'create'").select(_STUDY_NAME_COLUMN, _origin())


def _apply_newer_grants(rows: DataFrame, existing_calls: DataFrame) -> DataFrame:
    """Override a held or late-arriving row's role and access with those of a newer recorded grant.

    The row still adds its sites, but cannot revert values that may already have been sent to CDMS.
    """
    latest_grants = latest(
        existing_calls.select(F.inline("grants")), GRANTEE_KEY, "row_id"
    )
    latest_grants = latest_grants.select(
        *GRANTEE_KEY, F.struct("row_id", *_OVERWRITTEN_COLUMNS).alias("newest")
    )
    join_keys = {f"tidy_{name}": tidy(name) for name in GRANTEE_KEY}
    joined = join_lookup(
        rows.withColumns(join_keys),
        latest_grants.toDF(*join_keys, "newest"),
        list(join_keys),
    )
    is_superseded = F.col("newest.row_id") > F.col("row_id")
    overrides = {
        name: F.when(is_superseded, F.col(f"newest.{name}")).otherwise(F.col(name))
        for name in _OVERWRITTEN_COLUMNS
    }
    return joined.withColumns(overrides).select(*rows.columns)


def _grant(
    user: Column, study: Column, row_id: Column, role: Column, access: Column
) -> Column:
    """Build a row's grant struct, or null if the user or study is missing."""
    values = tidy(user), tidy(study), row_id, role, access
    fields = (
        value.alias(name)
        for value, name in zip(values, [*GRANTEE_KEY, "row_id", *_OVERWRITTEN_COLUMNS])
    )
    return F.when((values[0] != "") & (values[1] != ""), F.struct(*fields))
