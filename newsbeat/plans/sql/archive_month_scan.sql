SELECT fetch_id, doc_index, archive_year, archive_month, _id, abstract, web_url, lead_paragraph,
    source, head_main, keyword_values, pub_date, section_name, subsection_name, type_of_material
FROM archive_rows
