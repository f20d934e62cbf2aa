-- Projected drivers of support services, labelled with the services that use them.
-- uses: support
SELECT 'bed_days' AS driver, CAST(year AS INTEGER) AS year, bed_days AS value, 'lab, pharmacy' AS used_by FROM lab_demand
UNION ALL SELECT 'medical_visits', CAST(year AS INTEGER), medical_visits, 'lab, pharmacy' FROM lab_demand
UNION ALL SELECT setting || '_patients', CAST(year AS INTEGER), patients, 'imaging, pathology, transfusion' FROM setting_patients
