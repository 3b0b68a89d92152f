-- uses: zone_hour_terms
SELECT run_id, zone, leg, sea_h + origin_h + dest_h AS hours FROM zone_hour_terms
