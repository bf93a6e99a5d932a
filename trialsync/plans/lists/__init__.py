"""Study, site and user lists for CTMS and CDMS."""
