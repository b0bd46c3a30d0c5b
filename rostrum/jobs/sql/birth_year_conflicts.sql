WITH claims AS (
    SELECT DISTINCT id, year, age, year::BIGINT - age AS birth_year
    FROM unique_entries
    WHERE id IS NOT NULL AND year IS NOT NULL AND age BETWEEN 10 AND 80
),
usual AS (
    SELECT id, birth_year AS usual_birth_year
    FROM claims
    GROUP BY id, birth_year
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, birth_year DESC) = 1
)
SELECT * FROM claims JOIN usual USING (id) WHERE abs(birth_year - usual_birth_year) > 2
