"""Business constants shared by the jobs. Sponsor-specific values are also job parameters."""

# The `source_system` values of the two synchronised systems.
SYSTEMS = ("ctms", "cdms")

# Lifecycle codes of studies, sites and assignments.
ACTIVE_STATUS = "active__v"
ACTIVE_STATE = "active_state__v"
INACTIVE_STATE = "inactive_state__v"
RUNNING_STUDY_STATE = "active__c"

# The person type of the sponsor's own staff, who are never imported.
INTERNAL_PERSON_TYPE = "Internal"

# Initial watermark for a feed that has never been synchronised.
FIRST_WATERMARK = "2000-01-01T00:00:00.000Z"

# Milestone sets that make a study eligible for creation in CDMS.
CDMS_MILESTONE_SETS = ("OOW000000004010", "OOW000000000201", "OOW000000004001")

# Lowercase substrings of randomisation (IRT) vendor names, and the resulting study classes.
IRT_PARTNERS = ("quorvane allocation systems llc", "teshmarind")
IRT_STUDY = "IRT study"
NON_IRT_STUDY = "Non IRT study"

# The organization under which new CDMS studies are created.
SPONSOR = "Example Sponsor"

# Reasons recorded in the study creation failure log.
MISSING_IDENTIFIER = "Missing name or external_id"
CREATED_NOT_FOUND = "Created but not found"
REQUEST_FAILED = "Creation request failed"

# CTMS team role -> CDMS study role.
INVESTIGATOR = "CDMS Principal Investigator"
COORDINATOR = "CDMS Clinical Research Coordinator"
ROLE_MAP = {
    "Deputy Investigator": INVESTIGATOR,
    "Laboratory Staff": COORDINATOR,
    "Principal Investigator": INVESTIGATOR,
    "Regulatory Document Co-ordinator": COORDINATOR,
    "Study Co-ordinator": COORDINATOR,
    "Study Nurse": COORDINATOR,
    "Subinvestigator": INVESTIGATOR,
}

# The headers of the CDMS user-import template, in file order.
TEMPLATE_HEADERS = (
    "User Name",
    "Email",
    "User Type",
    "Title",
    "Last Name",
    "First Name",
    "Company",
    "Federated ID",
    "Language",
    "Locale",
    "Timezone",
    "Security Policy",
    "Cross Study Role",
    "Activation Date",
    "Send Welcome Email",
    "Add as Principal Investigator",
    "Study",
    "Study Environment",
    "Access to All Environments",
    "Study Role",
    "Access to All Sites",
    "Study Access",
    "Country Access",
    "Site Access",
    "Ignore LMS Status",
    "Domain Administrator",
    "Service Availability Notifications",
    "Product Announcement Emails",
    "Status",
)

# Table column -> template header.
TEMPLATE_COLUMNS = {
    header.lower().replace(" ", "_"): header for header in TEMPLATE_HEADERS
}

# Template values shared by all site staff. Fields not set here or elsewhere are left empty.
TEMPLATE_CONSTANTS = {
    "user_type": "Site",
    "language": "en",
    "locale": "en_GB",
    "timezone": "(GMT+01:00) Central European Time (Europe/Berlin)",
    "security_policy": "PlatformId",
    "send_welcome_email": "Yes",
    "add_as_principal_investigator": "No",
    "access_to_all_environments": "No",
    "access_to_all_sites": "No",
    "study_access": "Enabled",
    "ignore_lms_status": "No",
    "service_availability_notifications": "No",
    "product_announcement_emails": "No",
    "status": "Active",
}

# The Study Access value that revokes all of a user's access to a study on import.
ACCESS_DISABLED = "Disabled"

# Maximum number of users per bulk-import request.
IMPORT_BATCH_SIZE = 500

# Required and optional CSV headers by file kind.
REQUIRED_HEADERS = {
    "study_list": ("external_id__v", "global_id__sys", "name__v"),
    "template": ("User Name",),
}
OPTIONAL_HEADERS = {
    "study_list": ("status__v",),
    "template": ("Site Access", "Study"),
}
