lines AS (FROM landing_lines),
$decoded
