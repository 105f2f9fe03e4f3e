SELECT partition_no, msg_offset, status, _id, abstract, web_url, lead_paragraph, source, head_main,
    keyword_values,
    CASE WHEN keyword_values IS NOT NULL THEN [
        if(json_type(k, '$.rank') IN ('BIGINT', 'UBIGINT'), try_cast((k ->> 'rank') AS INT), NULL)
        FOR k IN json_extract(doc, '$.keywords[*]')
    ] END AS keyword_ranks,
    pub_date, section_name, subsection_name, type_of_material
FROM parsed_messages
