-- Leftmost class code in the sensor part of every designator; ties go to the earlier code.
WITH codes AS (
    SELECT code, ord FROM (SELECT unnest(['MOP','HYDGN0','VEL3D','ADCP','FLOBN','ZPLS','BOTPT','HYDBB','OBSBB','METBK',
        'CTD','TMPSF','CAMHD','CAM','FDCHP','DO','ENG','FL','HPIES','THSPH','RASFL','TRHPH','HYDLF','MASSP','NUTNR',
        'OSMOI','PPSDN','PCO2A','PCO2W','PARAD','PRESF','PHSEN','OBSSP','VELPT','SPKIR','OPTAA','WAVSS','PREST','COVIS',
        'AOA','SCT','SCP','D1000']) AS code, unnest(range(1, 44)) AS ord)
),
d AS (SELECT DISTINCT reference_designator, string_split(reference_designator, '-')[4] AS part FROM instrument_streams),
hits AS (SELECT d.reference_designator, c.code, instr(d.part, c.code) AS at, c.ord FROM d JOIN codes c ON instr(d.part, c.code) > 0)
SELECT d.reference_designator, arg_min(h.code, (h.at, h.ord)) AS group_code
FROM d LEFT JOIN hits h USING (reference_designator) GROUP BY d.reference_designator
