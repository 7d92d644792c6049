-- uses: component_amounts
SELECT * FROM component_amounts WHERE component = 'AP_OPEN'
