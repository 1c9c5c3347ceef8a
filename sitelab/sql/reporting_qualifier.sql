-- The qualifier printed with every current result.
WITH {{_current_results}}
SELECT test_id, cas_rn,
       CASE WHEN interpreted_qualifiers IS NOT NULL THEN split_part(interpreted_qualifiers, ',', 1)
            WHEN validator_qualifiers IS NOT NULL THEN validator_qualifiers
            WHEN detect_flag = 'N' THEN 'U'
            WHEN validated_yn = 'N' AND contains(lab_qualifiers, 'J') THEN 'J'
            ELSE '' END AS qualifier
FROM cur
