-- uses: decoded_routes
SELECT * EXCLUDE (route, doc, source_file, line_no) FROM decoded_routes WHERE route = 'topic'
