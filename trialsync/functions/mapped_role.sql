-- The CDMS role for the CTMS role named in `team_role`.
CASE
    WHEN team_role IN ('Deputy Investigator', 'Principal Investigator', 'Subinvestigator')
        THEN 'CDMS Principal Investigator'
    WHEN team_role IN ('Laboratory Staff', 'Regulatory Document Co-ordinator',
                       'Study Co-ordinator', 'Study Nurse')
        THEN 'CDMS Clinical Research Coordinator'
    ELSE ''
END
