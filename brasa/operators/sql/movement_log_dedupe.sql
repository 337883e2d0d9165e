-- One row per movement id (repeats are verbatim copies).
SELECT DISTINCT * FROM movimento_processo
