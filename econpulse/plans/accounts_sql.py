"""DuckDB reference queries for the account reports."""

USER_PERMISSIONS_VIEW = """
SELECT user_id, username, email, first_name, last_name, is_active, role_name, company_id,
       company_name, region_id, region_name, region_code, region_type, access_id,
       user_access.created_at AS access_created_at
FROM user_access JOIN app_users USING (user_id)
LEFT JOIN companies USING (company_id) LEFT JOIN source_regions USING (region_id)
"""

USER_ACCESS_SUMMARY_VIEW = """
SELECT user_id, username, email, first_name, last_name, is_active,
       string_agg(DISTINCT role_name, ', ' ORDER BY role_name) AS assigned_roles,
       count(access_id) AS total_grants,
       string_agg(DISTINCT company_name, ', ' ORDER BY company_name) AS accessible_companies,
       string_agg(DISTINCT region_name, ', ' ORDER BY region_name) AS accessible_regions
FROM app_users LEFT JOIN user_access USING (user_id)
LEFT JOIN companies USING (company_id) LEFT JOIN source_regions USING (region_id)
GROUP BY ALL
"""

USER_LOGIN_VIEW = """
SELECT user_id, username, password_hash, salt, email, is_active, updated_at FROM app_users
"""

USER_CAPABILITIES = """
SELECT user_id, list_sort(list_distinct(list(role_name))) AS role_names,
       list_sort(list_distinct(list(nullif(company_name, '')))) AS company_names,
       count(*) FILTER (role_name = 'admin') > 0 AS is_admin,
       count(*) FILTER (role_name IN ('admin', 'company')) > 0 AS can_view_assets
FROM app_users LEFT JOIN user_access USING (user_id) LEFT JOIN companies USING (company_id)
WHERE is_active GROUP BY user_id
"""

ACCESS_SCOPE_AUDIT = """
WITH held AS (
    SELECT user_id, username, count(access_id) AS grant_count, count(region_id) AS regional,
           count(*) FILTER (role_name = 'admin') AS admins,
           count(region_id) FILTER (role_name = 'admin') AS regional_admins,
           count(company_id) FILTER (role_name = 'admin' AND region_id IS NULL) AS company_admins,
           count(company_id) FILTER (role_name = 'company') AS company_grants
    FROM app_users LEFT JOIN user_access USING (user_id) WHERE is_active GROUP BY ALL
)
SELECT user_id, 'open_by_default' AS finding, username, grant_count FROM held
WHERE admins = 0 AND regional = 0
UNION ALL SELECT user_id, 'narrowed', username, grant_count FROM held
WHERE regional > 0 AND regional < grant_count AND admins = regional_admins
UNION ALL SELECT user_id, 'company_admin_sees_all', username, grant_count FROM held
WHERE company_admins > 0
UNION ALL SELECT user_id, 'company_grant_ignored', username, grant_count FROM held
WHERE admins > 0 AND admins = regional_admins AND company_grants > 0
"""
