SELECT
    entity_id AS employee_id, source_file, row_num,
    {{title['-] rec ->> 'first_name'}} AS first_name,
    {{title['-] rec ->> 'last_name'}} AS last_name,
    trim(concat_ws(' ', first_name, last_name), ' ') AS full_name,
    {{email rec ->> 'email'}} AS email,
    email IS NULL AS invalid_email_flag,
    {{phone rec ->> 'phone'}} AS phone,
    phone IS NULL AS invalid_phone_flag,
    {{title['&/-] rec ->> 'role'}} AS job_title,
    {{title['&/-] rec ->> 'department'}} AS department,
    {{id rec ->> 'work_location'}} AS store_id,
    {{date rec ->> 'hire_date'}} AS hire_date,
    {{number rec ->> 'salary'}} AS salary,
    {{time rec ->> 'last_modified_date'}} AS last_modified_date
FROM newest_records
WHERE feed = 'employees'
