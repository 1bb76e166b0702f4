-- uses: landed_documents
SELECT source_file, line_no, landed_at, member.key AS field_name, member.type, member.value
FROM landed_documents, json_each(doc) AS member
QUALIFY row_number() OVER (
    PARTITION BY source_file, line_no, field_name ORDER BY member.id DESC
) = 1
