-- uses: component_notes
SELECT * FROM component_notes WHERE component IN ('AR_OPEN', 'AP_OPEN')
