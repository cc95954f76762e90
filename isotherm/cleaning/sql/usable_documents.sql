SELECT * EXCLUDE (reason) FROM $cleaned_documents WHERE reason IS NULL
