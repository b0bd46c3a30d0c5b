SELECT * FROM clean
WHERE team IN (
    -- The featured teams.
    'United States', 'Soviet Union', 'Germany', 'Great Britain', 'France',
    'Italy', 'Sweden', 'Australia', 'Canada', 'Hungary'
)
