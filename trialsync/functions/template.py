"""Map rows to the 29-column schema of the user-import template."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.text import null_to_empty

# Template column -> source column in the import row.
_SOURCE_COLUMN_MAP = {
    "user_name": "user_name",
    "email": "user_name",
    "last_name": "last_name",
    "first_name": "first_name",
    "activation_date": "activation_date",
    "study": "study",
    "study_environment": "study",
    "study_role": "study_role",
    "country_access": "country_access",
    "site_access": "site_access",
}


def study_role(
    team_role: Column, role_map: Mapping[str, str] = rules.ROLE_MAP
) -> Column:
    """Map a CTMS team role to its CDMS role by exact name; return '' if it is unmapped."""
    if not role_map:
        return F.lit("")
    role_lookup = F.create_map(
        *(F.lit(role) for pair in role_map.items() for role in pair)
    )
    return null_to_empty(F.try_element_at(role_lookup, team_role))


def build_import_columns(
    role_map: Mapping[str, str] = rules.ROLE_MAP, keep_country: bool = False
) -> list[Column]:
    """Build the person-specific template columns from a person record with resolved names.

    Country access covers every site in the country, so it is empty unless ``keep_country`` is set.
    """
    country = (
        null_to_empty("`study_country__clinr.name__v`") if keep_country else F.lit("")
    )
    return [
        null_to_empty("email__clin").alias("user_name"),
        null_to_empty("last_name__v").alias("last_name"),
        null_to_empty("first_name__v").alias("first_name"),
        null_to_empty("start_date__clin").alias("activation_date"),
        null_to_empty("`study__clinr.name__v`").alias("study"),
        null_to_empty("`site__clinr.name__v`").alias("site_access"),
        study_role(F.col("`team_role__vr.name__v`"), role_map).alias("study_role"),
        country.alias("country_access"),
    ]


def build_template_columns(
    constants: Mapping[str, str] = rules.TEMPLATE_CONSTANTS,
) -> list[Column]:
    """Build all template columns in order from an import row. ``constants`` overrides defaults."""
    invalid_columns = set(constants) - (
        set(rules.TEMPLATE_COLUMNS) - set(_SOURCE_COLUMN_MAP)
    )
    if invalid_columns:
        raise ValueError(
            f"not constant columns of the template: {sorted(invalid_columns)}"
        )
    values = {**rules.TEMPLATE_CONSTANTS, **constants}

    def build_column(name: str) -> Column:
        return (
            F.col(_SOURCE_COLUMN_MAP[name])
            if name in _SOURCE_COLUMN_MAP
            else F.lit(values.get(name, ""))
        )

    return [build_column(name).alias(name) for name in rules.TEMPLATE_COLUMNS]


def alias_to_cdms_headers() -> list[Column]:
    """Alias the template columns to the headers CDMS expects, replacing null with ''."""
    return [
        F.expr(f"coalesce({name}, '') AS `{header}`")
        for name, header in rules.TEMPLATE_COLUMNS.items()
    ]
