SELECT * EXCLUDE (day) FROM converted_sightings WHERE day = '20180528'
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) = 1
