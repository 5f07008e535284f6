SELECT user_id, username, email, first_name, last_name, is_active,
       if(size(roles) > 0, array_join(roles, ', '), NULL) AS assigned_roles,
       coalesce(grant_count, 0) AS total_grants,
       if(size(companies) > 0, array_join(companies, ', '), NULL) AS accessible_companies,
       if(size(regions) > 0, array_join(regions, ', '), NULL) AS accessible_regions
FROM {auth}.app_users
LEFT JOIN (
    SELECT user_id, count(*) AS grant_count,
           sort_array(collect_set(role_name)) AS roles,
           sort_array(collect_set(company_name)) AS companies,
           sort_array(collect_set(region_name)) AS regions
    FROM {auth}.user_access
    LEFT JOIN {auth}.companies USING (company_id)
    LEFT JOIN {core}.source_regions USING (region_id)
    GROUP BY user_id
) USING (user_id)
