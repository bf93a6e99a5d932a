SELECT id, coalesce(email__clin, '') AS user_name, coalesce(email__clin, '') AS email,
       'Site' AS user_type, '' AS title, coalesce(last_name__v, '') AS last_name,
       coalesce(first_name__v, '') AS first_name, '' AS company, '' AS federated_id,
       'en' AS language, 'en_GB' AS locale,
       '(GMT+01:00) Central European Time (Europe/Berlin)' AS timezone,
       'PlatformId' AS security_policy, '' AS cross_study_role,
       coalesce(start_date__clin, '') AS activation_date, 'Yes' AS send_welcome_email,
       'No' AS add_as_principal_investigator, coalesce(staff.study, '') AS study,
       coalesce(staff.study, '') AS study_environment, 'No' AS access_to_all_environments,
       study_role, 'No' AS access_to_all_sites, 'Enabled' AS study_access, '' AS country_access,
       coalesce(site, '') AS site_access, 'No' AS ignore_lms_status, '' AS domain_administrator,
       'No' AS service_availability_notifications, 'No' AS product_announcement_emails,
       'Active' AS status
FROM $changed_site_staff staff
