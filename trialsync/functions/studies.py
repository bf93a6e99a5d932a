"""Filter and classification rules for individual study and site records."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialsync import rules
from trialsync.functions.text import tidy


def is_active() -> Column:
    """Check whether a study or site has exactly the active status; false if the status is null."""
    return F.col("status__v").eqNullSafe(rules.ACTIVE_STATUS)


def is_pending_cdms_link() -> Column:
    """Check whether a CTMS study is active, eligible for CDMS and not yet linked to it."""
    return (
        ~F.col("connect_to_vault_cdms__v")
        & (F.col("state__v") == rules.ACTIVE_STATE)
        & F.col("milestone_master_set__v").isin(*rules.CDMS_MILESTONE_SETS)
        & F.col("external_id__v").isNull()
    )


def mentions_irt_partner(
    text: Column | str, irt_partners: Sequence[str] = rules.IRT_PARTNERS
) -> Column:
    """Check whether a string contains a randomisation (IRT) vendor's name, ignoring case."""
    lowered = F.lower(text)
    return reduce(
        or_, (lowered.contains(name.lower()) for name in irt_partners), F.lit(False)
    )


def study_class(
    organizations: Column, irt_partners: Sequence[str] = rules.IRT_PARTNERS
) -> Column:
    """Classify a study as 'IRT study' or 'Non IRT study' by organization names; '' if unknown.

    A null name in the array makes the class unknown, since that organization might be the vendor.
    """
    joined_names = F.array_join(organizations, ", ")
    is_unknown = (
        (tidy(joined_names) == "")
        | joined_names.isin("[]", "null")
        | F.exists(organizations, lambda name: name.isNull())
    )
    return (
        F.when(is_unknown, "")
        .when(mentions_irt_partner(joined_names, irt_partners), rules.IRT_STUDY)
        .otherwise(rules.NON_IRT_STUDY)
    )
