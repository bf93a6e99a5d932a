-- A first run takes what a first person sync takes.
SELECT * FROM $person_import_template
