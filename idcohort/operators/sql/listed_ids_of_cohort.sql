SELECT did FROM id_cohorts WHERE src = 'bid_main' AND dt = '2018-09-15'
