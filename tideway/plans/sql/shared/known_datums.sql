SELECT unnest(['CRD', 'IGLD', 'LWD', 'MHHW', 'MHW', 'MTL', 'MSL', 'MLW', 'MLLW', 'NAVD', 'STND']) AS known
