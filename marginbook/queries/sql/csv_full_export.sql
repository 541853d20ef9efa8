SELECT * FROM uploaded_full_export
