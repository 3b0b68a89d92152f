-- uses: checked_exchanges
SELECT * EXCLUDE (is_undefined) FROM checked_exchanges
