"""Schemas for the raw tables and the records in each API feed."""

from functools import reduce
from operator import or_

from trialsync import rules


def _string_fields_ddl(*names: str) -> str:
    return ", ".join(f"`{name}` string" for name in names)


def _study_field_types(organization: str) -> dict[str, str]:
    types = {
        "connect_to_vault_cdms__v": "boolean",
        "organization_names": f"struct<data: array<{organization}>>",
    }
    return {name: types.get(name, "string") for name in STUDY_FIELDS}


def _to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())


# CTMS study fields, in the column order of the study export.
STUDY_FIELDS = (
    "name__v",
    "protocol_title__clin",
    "global_id__sys",
    "state__v",
    "connect_to_vault_cdms__v",
    "study_type__v",
    "milestone_master_set__v",
    "plat_edl_template__v",
    "critical_path_study__c",
    "cancellation_date__c",
    "european_union_study__c",
    "status__v",
    "study_migration__v",
    "id",
    "sponsoringfunding__c",
    "sponsor_organization__v",
    "external_id__v",
    "organization_names",
    "modified_date__v",
)

# Person record fields as returned by the API. The dots are part of the field names.
PERSON_FIELDS = (
    "email__clin",
    "name__v",
    "last_name__v",
    "first_name__v",
    "person_type__cr.name__v",
    "team_role__vr.name__v",
    "site_connect_user__v",
    "study__clinr.name__v",
    "study__clinr.status__v",
    "study_country__clinr.name__v",
    "site__clinr.name__v",
    "start_date__clin",
    "end_date__clin",
    "state__v",
    "modified_date__v",
)

NESTED_NAMES = "struct<data: array<struct<name__v: string>>>"

# Organizations are maps because a struct cannot distinguish a missing name from a null one.
STUDY_RECORD = f"struct<{_to_ddl(_study_field_types('map<string, string>'))}>"
FLAT_STUDY_RECORD = f"struct<{_to_ddl(_study_field_types('string') | {'organization_names': 'string'})}>"
TEXT_STUDY_RECORD = STUDY_RECORD.replace(" boolean", " string")
PERSON_RECORD = f"struct<{_string_fields_ddl(*PERSON_FIELDS)}>"
STUDY_USER_RECORD = (
    f"struct<{_string_fields_ddl('user_name__v', 'user_email__v', 'study_name')}>"
)

# List feed fields, keyed by feed name suffix. They do not conflict, so the merged schema can read
# all lists in one pass.
LIST_FIELDS = {
    "_study_list": {"name__v": "string"},
    "_site_list": {"name__v": "string"},
    "_study_site_list": {"name__v": "string", "sites__vr": NESTED_NAMES},
    "_user_list": {"user_name__v": "string", "user_email__v": "string"},
}
LIST_RECORD = f"struct<{_to_ddl(reduce(or_, LIST_FIELDS.values()))}>"

TABLE_SCHEMAS = {
    "api_pages": """
        page_id bigint, extract_id bigint, connector_id bigint, feed string, page_path string,
        http_status int, body string, fetched_at timestamp_ntz""",
    "cdms_studies": _string_fields_ddl("id", "name__v", "status__v", "external_id__v"),
    "create_calls": """
        call_id bigint, file_id bigint, call_kind string, study_master_name string,
        http_status int, body string, called_at timestamp_ntz""",
    "csv_files": """
        file_id bigint, file_kind string, file_name string, content string,
        uploaded_at timestamp_ntz""",
    "ctms_studies": _to_ddl(_study_field_types("struct<name__v: string>")),
    "feed_requests": """
        connector_id bigint, feed string, extract_id bigint, base_url string, session_file string,
        query string""",
    "import_calls": """
        call_id bigint, upload_id bigint, batch_no int, http_status int, body string,
        called_at timestamp_ntz""",
    "import_rows": f"""
        row_id bigint, upload_id bigint, uploaded_at timestamp_ntz,
        {_string_fields_ddl(*rules.TEMPLATE_COLUMNS)}""",
    "ref_names": _string_fields_ddl("id", "ref_kind", "name__v"),
    "site_list_rows": """
        line_id bigint, list_kind string, name__v string, sites__vr string, study__vr string""",
    "sites": _string_fields_ddl(
        "id", "source_system", "study__v", "name__v", "status__v"
    ),
    "study_persons": """
        change_id bigint, id string, email__clin string, name__v string, last_name__v string,
        first_name__v string, person_type__c string, team_role__v string,
        site_connect_user__v string, study__clin string, study_country__clin string,
        site__clin string, start_date__clin string, end_date__clin string, state__v string,
        previous_study_state__c string, modified_date__v string, landed_at timestamp_ntz""",
    "sync_log": "line_id bigint, connector_id bigint, log_line string",
    "user_accounts": """
        account_id bigint, source_system string, user_name__v string, user_email__v string""",
}
