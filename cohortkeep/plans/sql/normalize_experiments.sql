WITH collapsed AS (
    SELECT *, [
        array_to_string([
            concat_ws(if(e.technologyName IS NULL, ' ', ': '), e.technologyName, e.vendorName,
                e.value)
            FOR e IN from_json(
                entries,
                '[{"technologyName": "VARCHAR", "vendorName": "VARCHAR", "value": "VARCHAR"}]')
            IF coalesce(e.technologyName, e.vendorName, e.value) IS NOT NULL], ',')
        FOR entries IN json_extract(s, [
            '$.additionalinformation.analysisSoftware.software',
            '$.additionalinformation.equipment.equipmentName',
            '$.extraction.extractionKits.extractionKit',
            '$.processing.processingKits.processingKit',
            '$.processing.processingProtocols.processingProtocol'])] AS lists
    FROM experiment_sections
)
SELECT experiment_id, lists[1] AS analysis_software_name, lists[2] AS equipment_name,
       s ->> '$.experimentparameters.molecule.moleculeName' AS molecule_name,
       s ->> '$.experimentparameters.platform.platformName' AS platform_name,
       s ->> '$.experimentparameters.platform.platformSubType' AS platform_sub_type,
       s ->> '$.experimentparameters.platform.vendorName' AS vendor_name,
       s ->> '$.experimentparameters.technology.applicationName' AS application_name,
       s ->> '$.experimentparameters.technology.applicationSubType' AS application_sub_type,
       array_to_string(from_json(s -> '$.extraction.extractionProtocols.protocolName',
           '["VARCHAR"]'),
           ',') AS extraction_protocol_name,
       lists[3] AS extraction_kit, lists[4] AS processing_kit, lists[5] AS processing_protocol,
       CASE equipment_name
           WHEN 'Illumina NextSeq 500' THEN 'NextSeq500'
           WHEN 'Illumina HiSeq 2500' THEN 'HiSeq2500'
           WHEN 'Illumina HiSeq 4000' THEN 'HiSeq4000'
           WHEN 'Illumina MiSeq' THEN 'MiSeq'
           WHEN 'Illumina HiSeq X Ten' THEN 'HiSeqX'
           WHEN 'BioNano IrysView' THEN 'BionanoIrys'
           WHEN 'Illumina HiSeq 2500,Illumina NextSeq 500' THEN 'HiSeq2500,NextSeq500'
           WHEN 'Illumina NextSeq 500,Illumina HiSeq 2500' THEN 'HiSeq2500,NextSeq500'
           WHEN 'Illumina HiSeq 4000,Illumina MiSeq' THEN 'HiSeq4000,MiSeq'
           WHEN 'Illumina MiSeq,Illumina HiSeq 4000' THEN 'HiSeq4000,MiSeq'
           ELSE equipment_name END AS platform,
       CASE WHEN experiment_id IN ('675', '777', '778') THEN 'targetedSequencing'
            WHEN application_sub_type = 'Whole genome sequencing' THEN 'wholeGenomeSeq'
            WHEN application_sub_type = 'Exome sequencing' THEN 'exomeSeq'
            WHEN application_sub_type = 'Optical genome imaging' THEN 'wholeGenomeOpticalImaging'
            ELSE application_sub_type END AS assay
FROM collapsed
