WITH RECURSIVE a AS (
    SELECT member_id, lower(trim(first_name)) || chr(0) || lower(trim(last_name)) AS name,
           nullif(lower(trim(email)), '') AS email, nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
           date_of_birth AS born, nullif(postcode, '') AS postcode
    FROM raw_members WHERE trim(first_name) <> '' AND trim(last_name) <> ''
), reached AS (
    SELECT member_id, member_id AS other FROM raw_members
    UNION
    SELECT r.member_id, y.member_id
    FROM reached r JOIN a x ON x.member_id = r.other JOIN a y USING (name)
    WHERE x.email = y.email OR x.phone = y.phone OR x.born = y.born OR x.postcode = y.postcode
)
SELECT member_id, min(other) AS person_id, count(*) AS accounts FROM reached GROUP BY member_id
