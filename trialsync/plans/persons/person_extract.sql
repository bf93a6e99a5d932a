SELECT id, email__clin, name__v, last_name__v, first_name__v,
       person_type AS person_type__cr_name__v, team_role AS team_role__vr_name__v,
       site_connect_user__v, study AS study__clinr_name__v, study_status AS study__clinr_status__v,
       country AS study_country__clinr_name__v, site AS site__clinr_name__v,
       start_date__clin, end_date__clin, state__v, modified_date__v
FROM $changed_site_staff
