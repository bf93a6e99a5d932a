SELECT id, study AS study_master_name, study_class,
       CASE WHEN stage = 'INVALID' THEN 'REJECT'
            WHEN stage = 'REGISTERED' THEN 'REGISTERED'
            WHEN row_number() OVER (PARTITION BY study, stage ORDER BY id) > 1 THEN 'SAME_NAME'
            ELSE 'REQUEST' END AS decision
FROM $study_sync JOIN $study_provisioning_status USING (id)
