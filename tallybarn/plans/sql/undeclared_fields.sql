-- Every path and type in the landed JSON. It takes for granted that no object repeats a key.
WITH RECURSIVE bodies AS (
    SELECT tenant, entity AS source_name, pulled_on AS day, if(json_valid(body), body, NULL) AS text,
        CASE WHEN entity IN ('Customer', 'Vendor', 'Item', 'Employee') THEN json_extract(text, '$[*]')
            WHEN entity IN ('users', 'jobcodes', 'groups') THEN json_extract(text, '$.*') END AS members
    FROM entity_pages
    UNION ALL
    SELECT tenant, report, report_date, if(json_valid(body), body, NULL) AS text, [json_extract(text, '$')]
    FROM report_files
), records AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, *
    FROM (SELECT tenant, source_name, day, unnest(members) AS node FROM bodies) WHERE json_type(node) = 'OBJECT'
), nodes AS (
    SELECT record_no, '' AS path, node FROM records
    UNION ALL
    SELECT record_no, path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
), fields AS (
    SELECT tenant, source_name, path[2:] AS field_path,
        CASE json_type(nodes.node) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END
            AS json_type,
        count(*) AS value_count, count(DISTINCT record_no) AS record_count,
        min(day) AS first_seen, max(day) AS last_seen
    FROM nodes JOIN records USING (record_no)
    WHERE json_type(nodes.node) NOT IN ('OBJECT', 'ARRAY', 'NULL') GROUP BY ALL
), shared AS (
    SELECT 'Id|Active|MetaData\.(CreateTime|LastUpdatedTime)' AS master,
        master || '|Balance|CurrencyRef\.value|BillAddr\.(Id|Line1|City|CountrySubDivisionCode|PostalCode)'
            || '|PrimaryEmailAddr\.Address|PrimaryPhone\.FreeFormNumber' AS party
)
SELECT fields.*, coalesce(regexp_full_match(field_path, CASE source_name
    WHEN 'Customer' THEN party || '|FullyQualifiedName|SalesTermRef\.value|Mobile\.FreeFormNumber'
    WHEN 'Vendor' THEN party || '|DisplayName|Vendor1099'
    WHEN 'Item' THEN master || '|Name|Description|FullyQualifiedName|Taxable|Type|SubItem|Level'
        || '|(Parent|IncomeAccount|ExpenseAccount)Ref\.value'
    WHEN 'Employee' THEN NULL
    WHEN 'users' THEN 'id|first_name|last_name|group_id|active|employee_number|username|created|last_(active|modified)'
    WHEN 'jobcodes' THEN 'id|name|active|type'
    WHEN 'groups' THEN 'id|name|active|manager_ids\[\]'
    ELSE '(Rows\.Row\[\]\.)+(type|(Header\.)?ColData\[\]\.(value|id))' END), false) AS is_declared
FROM fields, shared
