"""Word list used to distinguish readable strings from random ones."""

# Common words in English prose and source code, followed by common English subwords.
DICTIONARY = """
    about access account action admin after and api application array auth base before buffer build
    cache call change check class client code config connection content context control count create
    data date default document element error event example factory field file for form from function
    get group handle here home image index input instance inter item key length level library line
    list load local main manager message method model module name new node not number object option
    order output page password path private process product project public query read request
    resource response result secret server service session set source start state static store
    string system table test text that the this time token type under update user value version view
    with word work write your
    able ance ate ble con ent ere est ght her ing ion ive ment ness ous over pre pro ter tion ver
""".split()
