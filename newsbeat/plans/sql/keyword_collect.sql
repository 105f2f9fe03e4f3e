SELECT _id, abstract, lead_paragraph, head_main, pub_date, keywords
FROM scored_versions
WHERE origin = 'table'
