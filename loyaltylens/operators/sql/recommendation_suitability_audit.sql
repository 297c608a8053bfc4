-- after: final_recommendations
WITH pairs AS (
    SELECT f.member_id, f.product_id, f.final_rank, m.script_customer, m.allergies, p.is_prescription, p.is_fragrance_free, p.ingredient_highlights
    FROM final_recommendations f JOIN raw_members m USING (member_id) JOIN raw_products p ON p.product_id = f.product_id
),
entries AS (SELECT *, trim(unnest(string_split(allergies, ','))) AS entry FROM pairs)
SELECT member_id, product_id, 'prescription' AS reason, final_rank FROM pairs
WHERE is_prescription AND script_customer IS DISTINCT FROM true
UNION ALL
SELECT DISTINCT member_id, product_id, 'fragrance', final_rank FROM entries
WHERE entry ILIKE 'fragrance' AND is_fragrance_free IS DISTINCT FROM true
UNION ALL
SELECT DISTINCT member_id, product_id, 'ingredient', final_rank FROM entries
WHERE entry <> '' AND contains(lower(ingredient_highlights), lower(entry))
