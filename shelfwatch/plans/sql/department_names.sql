-- The dashboard's name for each row of departments.
SELECT country_code, department_no,
       printf(if(country_code IN ('ES', 'PT', 'RO', 'UA'), '%03d. ', '%02d. '), department_no)
           || string_split(department_desc, '. ')[2] AS department_name
FROM departments
