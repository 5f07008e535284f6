"""DuckDB reference query for company groups, using a recursive transitive closure."""

COMPANY_ACCESS_GROUPS = """
WITH RECURSIVE members AS (
    SELECT user_id, company_id
    FROM user_access JOIN app_users USING (user_id) JOIN companies USING (company_id)
    WHERE role_name = 'company' AND is_active
),
ties AS (
    SELECT DISTINCT one.company_id AS here, other.company_id AS there
    FROM members one JOIN members other USING (user_id)
),
reach (company_id, here) AS (
    SELECT company_id, company_id FROM companies
    UNION SELECT company_id, there FROM reach JOIN ties USING (here)
),
grouped AS (SELECT company_id, min(here) AS group_id FROM reach GROUP BY company_id)
SELECT * FROM grouped JOIN (
    SELECT group_id, count(DISTINCT company_id) AS group_companies,
           count(DISTINCT user_id) AS group_users
    FROM grouped LEFT JOIN members USING (company_id) GROUP BY group_id
) USING (group_id)
"""
