"""Registry of the jobs and reports exposed by the CLI."""

from trialsync.plans.accounts import identities, matching, roster
from trialsync.plans.creation import (
    delivery,
    provisioning,
    requests,
    rollout,
    send_order,
)
from trialsync.plans.creation import reconcile as creation
from trialsync.plans.creation.onboarding import study_onboarding
from trialsync.plans.lists import exports
from trialsync.plans.lists import from_pages as list_pages
from trialsync.plans.lists import reconcile as list_checks
from trialsync.plans.pages import export, feeds, landing, triage
from trialsync.plans.persons import (
    estimates,
    history,
    onboarding,
    oversight,
    polling,
    template,
)
from trialsync.plans.persons.access_review import user_access_review
from trialsync.plans.persons.indexed_sync import person_sync_indexed
from trialsync.plans.runs import audit, duration
from trialsync.plans.studies import class_model, portfolio, remote_query, sync
from trialsync.plans.studies import from_pages as study_pages
from trialsync.plans.studies.audit import study_change_audit
from trialsync.plans.templates import files, imports, ingest, quality, validate
from trialsync.plans.templates.reconcile import user_import_reconcile
from trialsync.plans.templates.stored_lookups import template_validate_stored
from trialsync.streaming import calls, extracts, pages, persons, studies, templates

JOBS_BY_SUBJECT = {
    "Studies": (
        sync.study_sync,
        remote_query.remote_study_query,
        study_pages.study_sync_from_pages,
        study_pages.study_sync_with_salvage,
        study_pages.study_sync_skip_processed,
        study_pages.study_pages_upsert,
        study_change_audit,
        portfolio.organization_portfolio,
        class_model.study_class_model,
    ),
    "Study creation": (
        requests.study_create_requests,
        study_onboarding,
        rollout.cdms_rollout,
        delivery.cdms_delivery,
        provisioning.cdms_provisioning,
        creation.study_create_reconcile,
        creation.study_create_resume,
        creation.registry_lookup_results,
        creation.study_provisioning_status,
    ),
    "Study staff": (
        template.person_import_template,
        person_sync_indexed,
        template.person_template_from_pages,
        template.person_extract,
        template.person_site_access_rollup,
        onboarding.person_onboarding,
        polling.person_sync_daily_polls,
        polling.person_sync_missed_changes,
        polling.person_sync_lookback,
        history.person_feed_merge,
        history.person_assignment_history,
        oversight.access_revocation_candidates,
        user_access_review,
        oversight.person_reference_check,
        oversight.role_mapping_coverage,
        oversight.site_investigator_gaps,
        estimates.approx_study_headcount,
        estimates.approx_landing_lag,
    ),
    "Import templates": (
        ingest.csv_folder_ingest,
        files.csv_header_check,
        files.csv_template_ingest,
        files.template_folder_load,
        files.template_file_validate,
        validate.template_validate,
        template_validate_stored,
        validate.template_validate_last_name,
        validate.template_validate_inverted,
        validate.template_validate_global,
        validate.template_validate_all_errors,
        imports.user_import_csv_handoff,
        imports.user_import_payloads,
        send_order.user_import_send_order,
        user_import_reconcile,
        imports.user_access_append_merge,
        quality.template_duplicate_grants,
        quality.validation_error_summary,
        quality.unknown_study_suggestions,
    ),
    "Lists": (
        exports.active_study_lists,
        exports.active_site_lists,
        exports.user_list_export,
        exports.study_site_list_export,
        exports.study_site_lookup,
        list_pages.reference_lists_from_pages,
        list_pages.list_snapshot_diff,
        list_pages.users_by_study,
        list_checks.study_list_reconcile,
        list_checks.site_list_reconcile,
        list_checks.site_lookup_staleness,
    ),
    "API pages": (
        landing.api_feed_landing,
        triage.page_triage,
        triage.extract_completeness,
        triage.page_chain_walk,
        feeds.feed_watermarks,
        feeds.feed_schema_drift,
        export.feed_export_all_fields,
    ),
    "Accounts": (
        roster.user_roster_presence,
        roster.approx_roster_overlap,
        roster.approx_existing_user_screen,
        identities.account_identity_clusters,
        matching.person_account_matching,
    ),
    "Sync log": (
        audit.sync_run_audit,
        audit.state_store_outages,
        audit.watermark_anomalies,
        duration.sync_duration_model,
    ),
    "Streams": (
        studies.stream_study_sync,
        persons.stream_person_template,
        persons.stream_study_staffing,
        templates.stream_template_gate,
        calls.stream_create_verify_match,
        pages.stream_page_health,
        extracts.stream_extract_release,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
