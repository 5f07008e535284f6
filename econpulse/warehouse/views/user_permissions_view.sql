SELECT user_id, username, email, first_name, last_name, is_active,
       role_id, role_name, description AS role_description,
       company_id, company_name, region_id, region_name, region_code, region_type,
       access_id, user_access.created_at AS access_created_at
FROM {auth}.user_access
JOIN {auth}.app_users USING (user_id)
LEFT JOIN {auth}.roles USING (role_name)
LEFT JOIN {auth}.companies USING (company_id)
LEFT JOIN {core}.source_regions USING (region_id)
