"""Validate successive batches against precomputed lookup tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsync.functions.text import parse_name_list, tidy
from trialsync.operators.parallel import run_in_parallel
from trialsync.operators.validation import (
    validate_rows,
    with_release_status,
    build_login_roster,
)
from trialsync.plans.templates.validate import FINDING_COLUMNS, file_order
from trialsync.sources.site_lists import parse_study_lines
from trialsync.sources.tables import read_table, table_stamp
from trialsync.storage.bucketed import StoredLookup
from trialsync.storage.workspace import resolve_output_folder

LookupBuilder = Callable[[DataFrame], DataFrame]


class ValidationLookups:
    """Login roster and (study, site) lookup tables for a source, persisted in a folder.

    Each lookup is rebuilt only when the files of its source table have changed.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str):
        def load_lookup(
            name: str, key_cols: list[str], table: str, builder: LookupBuilder
        ) -> StoredLookup:
            return StoredLookup(spark, f"{folder}/{name}", key_cols).refresh(
                lambda: builder(read_table(spark, source, table)),
                table_stamp(spark, source, table),
            )

        self.roster, self.study_sites = run_in_parallel(
            spark,
            [
                partial(
                    load_lookup,
                    "roster",
                    ["user_name"],
                    "user_accounts",
                    _build_login_lookup,
                ),
                partial(
                    load_lookup,
                    "study_sites",
                    ["study", "site"],
                    "site_list_rows",
                    _build_study_site_lookup,
                ),
            ],
        )

    def check(self, rows: DataFrame, user_column: str = "user_name") -> DataFrame:
        """Run :func:`validate_rows` against only the logins, studies and sites referenced in ``rows``."""
        users = rows.select(tidy(user_column).alias("user_name"))
        requested_sites = rows.select(
            tidy("study"), parse_name_list("site_access")
        ).toDF("study", "sites")
        return validate_rows(
            rows,
            ["upload_id", "row_id"],
            self.study_sites.matching(_with_blank_site(requested_sites)),
            self.roster.matching(users),
            user_column=user_column,
        )


def _build_login_lookup(accounts: DataFrame) -> DataFrame:
    return build_login_roster(accounts).select("user_name", "presence")


def _build_study_site_lookup(site_list: DataFrame) -> DataFrame:
    study_sites = parse_study_lines(site_list).select(
        "study", F.array("site").alias("sites")
    )
    return _with_blank_site(study_sites).distinct()


def _with_blank_site(studies: DataFrame) -> DataFrame:
    """Explode ``sites`` into (study, site) rows, adding a (study, '') row for the study itself."""
    return studies.select(
        "study", F.explode(F.array_prepend("sites", "")).alias("site")
    )


def template_validate_stored(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    uploaded_after: str | None = None,
    user_column: str = "user_name",
) -> DataFrame:
    """Validate like ``template_validate``, without parsing or shuffling the lookups on every run.

    The roster and site list are stored bucketed in ``lookups``, and rebuilt when their source
    tables change. ``uploaded_after`` limits the batch to uploads after that timestamp.
    """
    lookups = ValidationLookups(
        spark, source, f"{resolve_output_folder(spark, output)}/lookups"
    )
    rows = read_table(spark, source, "import_rows")
    if uploaded_after:
        rows = rows.filter(
            F.col("uploaded_at") > F.lit(uploaded_after).cast("timestamp_ntz")
        )
    return with_release_status(
        lookups.check(rows, user_column), file_order(rows)
    ).select(*FINDING_COLUMNS)
