WITH regions (region, countries) AS (VALUES
    ('NORTH_AMERICA', ['United States', 'Canada', 'Mexico']),
    ('SOUTH_AMERICA', ['Brazil', 'Argentina', 'Chile', 'Colombia', 'Peru']),
    ('EUROPE', [
        'United Kingdom', 'Germany', 'France', 'Spain', 'Italy', 'Netherlands', 'Poland', 'Sweden', 'Norway',
        'Denmark', 'Belgium', 'Austria', 'Switzerland', 'Ireland', 'Portugal', 'Greece', 'Czech Republic', 'Finland']),
    ('ASIA', [
        'China', 'Japan', 'India', 'South Korea', 'Singapore', 'Thailand', 'Vietnam', 'Indonesia', 'Malaysia',
        'Philippines', 'Pakistan', 'Bangladesh', 'Taiwan']),
    ('OCEANIA', ['Australia', 'New Zealand']),
    ('MIDDLE_EAST', ['United Arab Emirates', 'Saudi Arabia', 'Israel', 'Turkey']),
    ('AFRICA', ['South Africa', 'Nigeria', 'Egypt', 'Kenya', 'Morocco'])
)
SELECT doc_seq, id, address.country AS country, coalesce(region, 'OTHER') AS region
FROM api_users
LEFT JOIN (SELECT region, unnest(countries) AS listed FROM regions) ON listed = address.country
