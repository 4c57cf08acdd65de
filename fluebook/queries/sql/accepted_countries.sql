-- The country codes that the register accepts.
SELECT unnest(string_split(
    'AT BE BG HR CY CZ DK EE FI FR DE GR HU IE IT LV LT LU MT NL PL PT RO SK SI ES SE NO IS LI', ' '
)) AS country_code
