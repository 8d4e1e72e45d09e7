SELECT region, unnest(string_split(states, ' ')) AS state
FROM (VALUES
    ('Norte', 'AC AM AP PA RO RR TO'),
    ('Nordeste', 'AL BA CE MA PB PE PI RN SE'),
    ('Centro-Oeste', 'DF GO MS MT'),
    ('Sudeste', 'ES MG RJ SP'),
    ('Sul', 'PR RS SC')
) regions(region, states)
